"""A quality classifier made of readable rules.

Small decision trees are grown over statistics of labelled texts. Every path
through a tree becomes a rule, a conjunction of thresholds; a logistic
regression with an L1 penalty keeps the few rules that matter and weighs
them. The result is one Spark column expression, so scoring a corpus is a
projection without Python.

Null texts count as empty and get a score like any other text. Labels that are
null or belong to no document are ignored, repeated ones count once. Without
labels of both kinds the score is the share of good labels, 0.5 when there are
none. Extra columns pass through untouched, unless they are named as the results.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

#: Labelled rows the rules are fitted on at most, chosen by a hash of their id.
FIT_ROWS = 20_000


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text, each a built-in expression over the whole text."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"[ \n\t]+")
    n_words = F.size(words)
    length = F.greatest(F.length(text), F.lit(1))

    def runs(pattern: str) -> Column:
        return F.size(F.split(text, pattern)) - 1

    return {
        "n_words": n_words.cast("double"),
        "word_length": F.length(text) / n_words,
        # On a log scale, since long texts repeat more of their words.
        "distinct_words": F.log(F.size(F.array_distinct(words)) + 1.0) / F.log(n_words + 1.0),
        "capital_runs": runs("[A-ZÀ-Þ]{2,}") / n_words,
        "symbol_runs": runs(r"[#$%&*+<=>@\\^_`{}~]+") / n_words,
        "bars": runs("[|]") / n_words,
        "mark_runs": runs("[!?]+") / n_words,
        "stops": runs("[.,;:]+") / n_words,
        "line_breaks": runs("\n") / length,
    }


@dataclass(frozen=True)
class Threshold:
    feature: int
    above: bool
    value: float


Rule = tuple[Threshold, ...]


def tree_rules(description: str) -> list[Rule]:
    """The path to every node below the root, from a Spark tree's printed form."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent = len(found[1])
            path = [(i, t) for i, t in path if i < indent]
            path.append((indent, Threshold(int(found[2]), found[3] == ">", float(found[4]))))
            rules.append(tuple(t for _, t in path))
    return rules


def rule_column(rule: Rule, features: list[str], statistic: Callable[[str], Column] = F.col) -> Column:
    """1 where all thresholds of ``rule`` hold, else 0."""
    holds = F.lit(True)
    for t in rule:
        value = statistic(features[t.feature])
        holds = holds & (value > t.value if t.above else value <= t.value)
    return F.when(holds, 1.0).otherwise(0.0)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over the statistics named in ``features``."""

    features: list[str]
    intercept: float
    weights: list[tuple[Rule, float]]

    def score(self, statistic: Callable[[str], Column] = F.col) -> Column:
        """Probability of good quality, given each feature's column."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + rule_column(rule, self.features, statistic) * weight
        return 1 / (1 + F.exp(-total))


def fit_rule_ensemble(
    labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleEnsemble:
    """Fit on a small table of statistics and a ``label`` of 0 or 1."""
    features = [c for c in labelled.columns if c != "label"]
    counts = dict(labelled.groupBy("label").count().collect())
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        share = good / (good + bad) if good + bad else 0.5
        return RuleEnsemble(features, {0.0: -20.0, 1.0: 20.0}.get(share, 0.0), [])
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5).fit(vectors)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree.toDebugString)))
    if not rules:
        odds = F.log(F.lit(good / bad))
        return RuleEnsemble(features, labelled.sparkSession.range(1).select(odds).first()[0], [])
    held = array_to_vector(F.array(*[rule_column(r, features) for r in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(labelled.select("label", held.alias("features")))
    weights = [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w]
    return RuleEnsemble(features, float(model.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from fitting: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(
    docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, names: tuple[str, str] = ("held_out", "score")
) -> DataFrame:
    """``docs`` with two columns called ``names``: whether a document was kept back
    from fitting and its score, fitted on at most ``fit_rows`` labels."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(fit_rows)
    )
    statistics = text_statistics(F.col("text"))
    fitted = staged(
        docs.select("doc_id", "text")
        .join(staged(chosen, "quality_labels"), "doc_id")
        .select("label", *[c.alias(n) for n, c in statistics.items()]),
        "quality_statistics",
    )
    model = fit_rule_ensemble(fitted)
    # One value holds all statistics, so a later filter on the score does not compute them for each threshold.
    values = F.array(F.struct(*[c.alias(n) for n, c in statistics.items()]))
    score = F.element_at(F.transform(values, lambda v: model.score(lambda name: v[name])), 1)
    return docs.withColumns({names[0]: held_out(F.col("doc_id")), names[1]: score})


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and verdict of all documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    scored = quality_scores(docs, spark.read.parquet(table_path(tables, "labels")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
