"""Odd pages, long blanks, repeated rows and clashing columns neither stop a job nor lose text. All texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.llm.decontamination import window_occurrences
from orderlens.llm.line_frequency import drop_site_boilerplate
from orderlens.llm.page_text import main_text
from orderlens.llm.rule_ensemble import quality_scores
from orderlens.llm.token_attribution import RANK_FILE, encode, load_encoding

STORY = "<p>A story.</p>"
PAGES = {
    f"<body><![foo[ x ]]>{STORY}</body>": "A story.",
    f"<body><![ ]>{STORY}</body>": "A story.",
    f"<!--[if IE]><p>old</p><![endif]--><body><![if !IE]>{STORY}<![endif]></body>": "A story.",
    f"<title>Site</title><body>{STORY}": "A story.",
    f'<body><div class="site has-sidebar">{STORY}</div>': "A story.",
    f'<body><div id="content" class="no-sidebar">{STORY}</div>': "A story.",
    f'<body><article class="post comments-open">{STORY}</article>': "A story.",
    f'<body><div class="site-footer">legal</div><div class="cookie-banner">ok?</div>{STORY}': "A story.",
    f"<body>{'<div>' * 300}deep{'</div>' * 300}{STORY}<nav>menu</nav>": "deep\n\nA story.",
    f"<body>{'<div>' * 200}<script>x</script>deep<nav>menu</nav> end": "deep\n\nend",
    # What a page breaks off in is text.
    f"{STORY}<![CDATA[": "A story.\n\n<![CDATA[",
}


def test_odd_pages_keep_their_text(spark):
    pages = [(i, f"http://host{i}/", html) for i, html in enumerate(PAGES)]
    pages.append((99, "http://deep/", "".join(f"<div>{i}" for i in range(4000))))
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found.pop(99) == "\n\n".join(map(str, range(4000)))
    assert found == dict(enumerate(PAGES.values()))


@pytest.mark.parametrize("blank", [" ", "\n", "\t"])
def test_long_blanks_keep_their_tokens(blank):
    encoding, _ = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    text = f"a{blank * 70_001}b"
    assert encode(encoding, text) == encoding.encode_ordinary(text)
    longest = f"a{blank * 1_000_000}b"
    assert encoding.decode(encode(encoding, longest)) == longest


def test_repeated_documents_stay_single_in_occurrences(spark):
    docs = spark.createDataFrame([(1, "x one two three y")] * 2, "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    assert [(r.doc_id, r.n_hit, r["items"]) for r in window_occurrences(docs, items).collect()] == [(1, 3, [7])]


def test_sentences_on_few_pages_and_blank_lines_stay(spark):
    said = lambda i: "She said nothing." if i in (3, 20, 30) else f"middle {i}"
    rows = [(i, "a", f"start {i}\r\n\r\n{said(i)}\r\n \t\r\nend {i}\r\n") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert {r.doc_id: r.text for r in drop_site_boilerplate(docs, F.col("source")).collect()} == {i: t for i, _, t in rows}


def test_results_take_other_names_beside_equal_columns(spark):
    docs = spark.createDataFrame([(i, "some text", 5.0) for i in range(4)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_scores(docs, labels, names=("kept back", "quality")).collect()
    assert {(r.score, r.quality) for r in rows} == {(5.0, 0.5)}
