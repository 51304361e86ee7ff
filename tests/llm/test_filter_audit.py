"""The filter audit against running the filters one after the other, on texts made up for the test."""

import re
from collections import Counter
from itertools import permutations

from sluice.llm import filter_audit

DOCS = "doc_id long, text string, lang string, source string, failed int"
TEXTS = ["", " \t", "a b", " ".join(f"w{i}" for i in range(60)), " ".join("Ab" for _ in range(60)), " ".join(f"W{i}" for i in range(60)),
         "x # y " + " ".join(f"é{i}" for i in range(60)), "\x85 ".join("one two three" for _ in range(30)), "ÄÖ" * 40, "A" * 5 + "é" * 95, "A" * 6 + "é" * 94]


def run_filters(rows, labels):
    """Counts by running every order on the rows themselves."""
    def failures(doc_id, text):
        words = re.findall("[^ \t-\r]+", text)
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and any(i is not None and i < doc_id and t == text for i, t, _ in rows)}

    rows = [(i, t or "", s or "") for i, t, s in rows]
    marked = [(part, failures(i, t), (i, 1, 0) in labels or (i, 1, 1) in labels, (i, 0, 1) in labels or (i, 1, 1) in labels) for i, t, part in rows]
    out, by_filter = Counter(), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, failed, good, toxic in marked:
            gone = False
            for step, name in enumerate(order, 1):
                key = (part, order, step)
                out[key + ("removed",)] += failed[name] and not gone
                out[key + ("redundant",)] += failed[name] and gone
                out[key + ("unique_fails",)] += failed[name] and sum(failed.values()) == 1
                out[key + ("good_lost",)] += failed[name] and not gone and good
                out[key + ("toxic_lost",)] += failed[name] and not gone and toxic
                by_filter[part, name] += failed[name] and not gone
                gone |= failed[name]
                out[key + ("kept",)] += not gone
    for part, order, step in {k[:3] for k in out}:
        out[part, order, step, "shapley"] = by_filter[part, order[step - 1]]
    return out


def test_all_orders_like_running_the_filters(spark, scratch_dir):
    rows = [(i, TEXTS[i * 7 % len(TEXTS)], None if i % 9 == 0 else f"s{i % 2}") for i in range(60)]
    rows += [(100, None, ""), (None, TEXTS[3], "s1"), (101, TEXTS[3], "s0"), (101, TEXTS[3], "s0")]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 60, 2)] + [(101, 1, 1), (101, 1, 1), (None, 1, 1), (7, None, None)]
    spark.createDataFrame([(i, t, None, s, 5) for i, t, s in rows], DOCS).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    got = filter_audit.document_filter_audit(spark, scratch_dir).collect()
    want = run_filters(rows, {label for label in labels if label[0] is not None})
    assert len(got) == 600 * len({s or "" for _, _, s in rows})
    for row in got:
        for count in filter_audit.COUNTS:
            assert row[count] == want[row.part, row.filter_order, row.step, count], (row, count)


def test_no_documents_give_no_rows(spark, scratch_dir):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert filter_audit.document_filter_audit(spark, scratch_dir).count() == 0
