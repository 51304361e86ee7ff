"""Finding credentials, told apart from widely copied examples by who uses them.

Patterns propose candidates in every text. Each candidate's hash is then counted
over the whole corpus by distinct repositories and owners: a value that many owners
share is an example from a manual, one that a single owner uses looks live. Owners alone decide: one owner may
copy a live credential to any number of repositories.
Opaque strings that no pattern names count as secrets only if they look live. Web addresses and file paths never do.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import ship_library, store, texts
from sluice.sources.tables import load_table

# Kind, pattern, group that holds the value, and the value's least length, in the order in which kinds are listed.
PATTERNS = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
_COMPILED = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in PATTERNS]
# Runs of hexadecimal digits are searched at their least length at once: most words hold shorter ones.
_COMPILED[2] = ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16)
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = [kind for kind, *_ in PATTERNS] + ["opaque"]
# A cheap test in the query engine for texts that may hold a candidate at all.
_MAYBE = (r"[0-9][A-Za-z+/_-]|[A-Za-z+/_-][0-9]|[0-9a-f]{16}|AKIA[A-Z0-9]{14}|"
          r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]")


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _looks_random(value: str) -> bool:
    """Whether letters and digits mix and change case as often as in a random string, unlike words joined by marks."""
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "" for c in value]
    changes = sum(bool(a and b and a != b) for a, b in zip(kinds, kinds[1:]))
    return "0" in kinds and len(set(kinds) - {""}) > 1 and changes * 4 >= len(value) and _entropy(value) >= 3.5


def _in_address(text: str, start: int) -> bool:
    """Whether the string at ``start`` belongs to a web address or a file path."""
    before = re.split(r"[\s\"'<>()=,;]", text[max(0, start - 300):start])[-1]
    return text[start] == "/" or "/" in before or before.endswith((".", "~", "@", "\\"))


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end (code points, end exclusive) and hash of the value of each candidate, in order of
    start, then kind. Opaque strings mix letters and digits, look random and overlap no other candidate."""
    found = [(kind, match.start(), match.end(), match[group])
             for kind, pattern, group, least in _COMPILED for match in pattern.finditer(text)
             if len(match[group]) >= least]
    taken = [(start, end) for _, start, end, _ in found]
    for match in _OPAQUE.finditer(text):
        value = match[0]
        if (_looks_random(value) and not _in_address(text, match.start())
                and not any(start < match.end() and match.start() < end for start, end in taken)):
            found.append(("opaque", match.start(), match.end(), value))
    found.sort(key=lambda own: (own[1], KINDS.index(own[0])))
    return [(kind, start, end, hashlib.sha256(value.encode()).hexdigest()) for kind, start, end, value in found]


def _candidates(batch: pa.Array) -> pa.Array:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hash", pa.string())])
    return pa.array([[dict(zip(span.names, own)) for own in candidates(text)] for text in texts(batch)], pa.list_(span))


def count_owners(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """``repositories`` and ``owners`` that use each candidate ``hash`` in the whole corpus.

    A null repository or owner counts as one of its own kind.
    """
    uses = found.select(F.explode("candidates.hash").alias("hash"),
                        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    by_owner = uses.distinct().groupBy("hash", "owner").count()
    return by_owner.groupBy("hash").agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(documents: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source",
                 example_owners: int = 3, keep_text: bool = False) -> DataFrame:
    """Add the columns ``candidates`` (kind, start, end, hash) and ``examples``, the hashes among them that at least
    ``example_owners`` owners use, to all rows and columns; the text itself only stays with ``keep_text``.

    A null text has no candidates. Repeated rows count as one use.
    """
    ship_library(documents.sparkSession)
    spans = F.arrow_udf(_candidates, "array<struct<kind: string, start: long, end: long, hash: string>>")
    found = documents.withColumn("candidates", spans.asNondeterministic()(F.col(text)))
    found = found.withColumn("_row", F.monotonically_increasing_id())
    found = store(found if keep_text else found.drop(text), "secrets")
    shared = count_owners(found, repository, owner).where(F.col("owners") >= example_owners).select("hash")
    examples = (found.select("_row", F.explode(F.array_distinct("candidates.hash")).alias("hash"))
                .join(shared, "hash").groupBy("_row").agg(F.collect_list("hash").alias("examples")))
    return (found.join(examples, "_row", "left").drop("_row")
            .withColumn("examples", F.coalesce("examples", F.array().cast("array<string>"))))


def _mask(batch: pa.Array, spans: pa.Array, examples: pa.Array) -> pa.Array:
    out = []
    for text, own, known in zip(batch.to_pylist(), spans.to_pylist(), examples.to_pylist()):
        parts, last = [], 0
        for span in own:
            if span["end"] <= last or (span["kind"] == "opaque" and span["hash"] in known):
                continue
            if span["start"] >= last:
                parts += [text[last:span["start"]], "<example-secret>" if span["hash"] in known else "<secret>"]
            last = span["end"]
        out.append(text if text is None else "".join([*parts, text[last:]]))
    return pa.array(out, pa.string())


def mask_secrets(documents: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """All rows and columns, with each secret in ``text`` replaced by ``<secret>``, or by ``<example-secret>`` where
    many owners share it. Opaque strings that many owners share stay, and so do web addresses and file paths. Texts without
    secrets stay as they are and are not moved."""
    suspicious = F.coalesce(F.col(text).rlike(_MAYBE), F.lit(False))
    others = [name for name in documents.columns if name != text]
    own = documents.where(suspicious).select(  # no name can clash
        F.struct(*others).alias("_own"), F.col(text).alias("text"), F.col(repository).alias("repository"), F.col(owner).alias("owner"))
    found = find_secrets(own, "text", "repository", "owner", keep_text=True)
    masked = F.arrow_udf(_mask, "string")(F.col("text"), F.col("candidates"), F.col("examples"))
    found = found.select("_own", masked.alias("text")).select("_own.*", F.col("text").alias(text))
    return documents.where(~suspicious).unionByName(found)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, each document standing for a repository and its source for the owner.

    Columns: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the number of spans of each pattern; ``base_sha256``
    of those spans as ``kind:start:end``, joined by commas; ``spans``, the same text with opaque strings that
    look live added; ``n_examples`` and ``n_live``, the spans that many and that few owners share.
    """
    found = find_secrets(load_table(spark, data_dir, "documents").select("doc_id", "source", "text"))

    def named(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(condition: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", condition)).cast("long")

    base = F.filter("candidates", lambda s: s["kind"] != "opaque")
    spans = F.filter("candidates", lambda s: (s["kind"] != "opaque") | ~F.array_contains("examples", s["hash"]))
    def is_kind(kind: str) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    kinds = [count(is_kind(kind)).alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.withColumn("spans", spans).select(
        "doc_id", *kinds, F.sha2(named(base), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"),
        count(lambda s: F.array_contains("examples", s["hash"])).alias("n_examples"),
        count(lambda s: ~F.array_contains("examples", s["hash"])).alias("n_live"))
