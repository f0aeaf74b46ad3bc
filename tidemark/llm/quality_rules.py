"""Quality rules as a ledger: every rule is judged once per document and leaves one bit.

The ledger holds each document's measurements and, in ``failures``, the bits of the rules it fails.  A policy
is a set of rules that reject.  Trying another policy, or asking what a single rule costs, is bit arithmetic on
the ledger; no text is read again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8


#: Conditions on the measurements under which a document fails; a rule's place is its bit, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 50 * word_chars",
}

#: Rules that reject a document, by version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def rule_bits(rules: Sequence[str]) -> int:
    """The bits of the named rules, to compare with ``failures``."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def _chars_outside(pattern: str) -> Column:
    return F.length(F.regexp_replace("text", pattern, "")).cast("long")


def _repeated_words(places: str) -> Column:
    """Words in the windows that occur more than once, from the windows' hashes sorted with their places."""
    sorted_at = F.col(places)
    twice = F.filter(sorted_at, lambda w, i: w["hash"].eqNullSafe(F.get(sorted_at, i - 1)["hash"])
                     | w["hash"].eqNullSafe(F.get(sorted_at, i + 1)["hash"]))
    starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
    # A start covers the words up to the next one, at most a window; the state is (words, last start).
    first = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, first, lambda s, at: F.struct(
        (s["words"] + F.least(F.lit(WINDOW), at - s["last"])).alias("words"), at.alias("last")), lambda s: s["words"])


def rule_ledger(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, the measurements and ``failures`` of every row of ``docs``.

    Words are runs of characters other than space and the control characters 9 to 13.  ``n_dup_lines`` counts
    lines with a word that equal an earlier one, ``n_repeat_words`` the words in runs of eight that occur twice
    or more in the text.  A null text counts as empty: all measurements are 0 and only ``few_words`` fails.
    Repeated rows are judged one by one; other columns, whatever their names, are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_tm_id"), F.coalesce("text", F.lit("")).alias("text"))
    inner = F.btrim("text", F.lit(" \t\n\v\f\r"))
    split = texts.select(
        "_tm_id",
        F.when(F.length(inner) > 0, F.split(inner, BLANKS)).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        _chars_outside(BLANKS).alias("word_chars"),
        _chars_outside(r"[^#*$%&|<>]+").alias("n_symbols"),
        _chars_outside(r"[^\p{Lu}]+").alias("n_capitals"))
    hashed = split.select(
        "_tm_id", "word_chars", "n_symbols", "n_capitals", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    last = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    windows = hashed.withColumn("windows", F.transform(F.slice("hashes", 1, last), lambda first, i: F.xxhash64(
        first, *[F.get(F.col("hashes"), i + step) for step in range(1, WINDOW)])))
    # Most texts repeat nothing; only the others need their windows sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.withColumn("places", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    measured = placed.withColumn("n_repeat_words", F.when(
        F.col("places").isNull(), 0).otherwise(_repeated_words("places")).cast("long"))
    # As the output of a generator, the measurements stay computed once: a filter on the ledger would otherwise be
    # moved below them and repeat all of their work inside its condition.
    measured = measured.select("_tm_id", F.inline(F.array(F.struct(*MEASUREMENTS))))
    failures = F.lit(0).cast("long")
    for bit, fails in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0).cast("long"))
    return measured.select(F.col("_tm_id").alias(id_col), *MEASUREMENTS).withColumn("failures", failures)


def rejected_by(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """Whether the policy rejects a ledger row."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(policies[policy])).cast("long")) != 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """What each rule of each policy does: ``policy, rule, documents, kept, failed, only_failed``.

    ``only_failed`` documents would be kept if the rule were taken out of the policy.  All figures come from one
    aggregation over the failure bits; an empty ledger gives zeros.
    """
    bits = F.col("failures")
    rows = []
    for policy, rules in policies.items():
        within = bits.bitwiseAND(F.lit(rule_bits(rules)).cast("long"))
        for rule in rules:
            own = F.lit(rule_bits([rule])).cast("long")
            rows.append(F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                                 F.count(F.lit(1)).alias("documents"), F.count_if(within == 0).alias("kept"),
                                 F.count_if(bits.bitwiseAND(own) != 0).alias("failed"),
                                 F.count_if(within == own).alias("only_failed")))
    return ledger.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
