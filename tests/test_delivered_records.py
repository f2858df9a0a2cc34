"""Records of a delivered file leave the task in parts."""

import pyarrow as pa

from orderlens.sources import delivered_files


def test_a_long_file_is_never_held_as_a_whole(monkeypatch):
    monkeypatch.setattr(delivered_files, "RECORDS_AT_ONCE", 4, raising=False)
    text = "Order ID,Profit\n" + "".join(f"o{i},{i}\n" for i in range(10))
    rows = {"delivery_id": [7, 8], "file_name": ["a.csv", None], "sent_at": [None, None], "file_text": [text, None]}
    parts = list(delivered_files._records(iter([pa.RecordBatch.from_pydict(rows)])))
    assert [part.num_rows for part in parts] == [4, 4, 4]
    records = [row for part in parts for row in part.to_pylist()]
    assert [(r["delivery_id"], r["line_no"], r["record_no"]) for r in records] == [*((7, i + 1, i) for i in range(11)), (8, 1, 0)]
    assert records[3]["fields"][0] == "o2" and records[-1]["problem"] == "no header"
