"""Text column functions.

These reproduce the string semantics of the JVM programs the jobs were first
written for (``String.split``, ``String.trim``, UTF-16 lengths) with native
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Han characters as counted by the corpus statistics: the CJK Unified
# Ideographs block from U+4E00 to U+9FA5.
HAN_CLASS = "\\x{4E00}-\\x{9FA5}"


def split_fields(s: Column | str, sep: str = " ") -> Column:
    """Split like Java's ``String.split(sep)`` for a separator of one character.

    Trailing separators are dropped, inner and leading ones yield empty fields,
    a non-empty string made only of separators gives ``[]`` and ``""`` gives
    ``[""]``.
    """
    s = F.col(s) if isinstance(s, str) else s
    stripped = F.rtrim(s, F.lit(sep))  # one pass, also over long runs of separators inside the text
    return (F.when((F.length(s) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, f"\\Q{sep}\\E", -1)))


def trim_control(s: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends, as Java's ``trim``."""
    s = F.col(s) if isinstance(s, str) else s
    return F.btrim(s, F.lit("".join(map(chr, range(33)))))


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units, so a character beyond U+FFFF counts 2."""
    s = F.col(s) if isinstance(s, str) else s
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("bigint")


def han_runs(s: Column | str) -> Column:
    """Every maximal run of Han characters, in order, repeats included."""
    s = F.col(s) if isinstance(s, str) else s
    return F.regexp_extract_all(s, F.lit(f"[{HAN_CLASS}]+"), 0)


def han_bigrams(runs: Column) -> Column:
    """Each pair of adjacent characters of each Han run (L - 1 pairs per run)."""
    return F.flatten(F.transform(
        runs,
        lambda r: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(r) - 1, F.lit(0))),
            lambda i: F.substring(r, i, 2)),
    ))


def word_terms(s: Column | str) -> Column:
    """Terms of a text: runs of non-Han letters or digits, plus Han bigrams.

    Han runs are cut into overlapping character pairs, a dictionary-free
    stand-in for word segmentation; other letters and digits form whole runs.
    """
    s = F.col(s) if isinstance(s, str) else s
    latin = F.regexp_extract_all(s, F.lit(f"(?:(?![{HAN_CLASS}])[\\p{{L}}\\p{{Nd}}])+"), 0)
    pairs = han_bigrams(han_runs(s))
    # Runs of length one give an empty sequence of pairs; drop the
    # substring artefacts that an empty run could leave behind.
    pairs = F.filter(pairs, lambda t: F.length(t) == 2)
    return F.concat(latin, pairs)


def first_code_unit_bucket(s: Column | str, n: int) -> Column:
    """First UTF-16 code unit of ``s`` modulo ``n``; an empty string gives 0."""
    s = F.col(s) if isinstance(s, str) else s
    cp = F.ascii(s)
    unit = F.when(cp >= 0x10000, F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)).otherwise(cp)
    return F.pmod(unit, F.lit(n)).cast("int")


def int_percent(part: Column, total: Column) -> Column:
    """Truncating percentage ``part * 100 div total``, exact in integers."""
    return F.call_function("div", part.cast("bigint") * 100, total.cast("bigint"))
