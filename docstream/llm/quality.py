"""Quality rules as a ledger: every rule is evaluated once, policies come later.

The ledger keeps, per document, its measurements and one failure bit per rule.
A policy is a named set of bits, so changing one, or asking what a rule alone
removes, reads the narrow ledger and never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"


def _rules() -> dict[str, Column]:
    """What fails each rule; the limits follow those published for web text."""
    words = F.col("n_words")
    return {
        "few_words": words < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * words,
        "many_symbols": 10 * F.col("n_symbols") > words,
        "word_length": (F.col("word_chars") < 3 * words) | (F.col("word_chars") > 10 * words),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
    }


BITS = {rule: 1 << i for i, rule in enumerate(
    ("few_words", "repeated_words", "many_symbols", "word_length", "repeated_lines"))}
BASE_RULES = ("few_words", "repeated_words")
POLICIES = {"1": BASE_RULES, "2": tuple(BITS)}
CURRENT_POLICY = "2"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules`` as one number."""
    return reduce(int.__or__, (BITS[r] for r in rules), 0)


def _repeated_positions(windows: Column) -> Column:
    """Sorted positions of the windows whose hash occurs twice or more."""
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda a, s, i: F.coalesce(F.get(a, i).h == s.h, F.lit(False))
    repeated = F.transform(F.array(numbered), lambda a: F.filter(
        a, lambda s, i: same(a, s, i - 1) | same(a, s, i + 1)))[0]
    return F.sort_array(F.transform(repeated, lambda s: s.i))


def _covered(positions: Column, width: int) -> Column:
    """Words covered by windows of ``width`` words at sorted ``positions``."""
    start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(positions, start, lambda s, p: F.struct(
        p.alias("last"), (s.covered + F.least(F.lit(width), p - s["last"])).alias("covered")), lambda s: s.covered)


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the measurements of each whole ``text`` as long columns.

    Words are runs of characters other than ASCII white space. n_lines counts
    lines with a word and n_dup_lines those equal to an earlier one.
    n_repeat_words counts the words in 3-word windows found twice or more.
    A null text has no words and no lines.
    """
    text = F.coalesce("text", F.lit(""))
    split = (docs.withColumn("_words", F.array_remove(F.split(text, f"{BLANK}+"), ""))
             .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    hashed = split.withColumn("_windows", F.when(F.size("_words") < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(
            F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))))
    repeats = F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0)).otherwise(
        _covered(_repeated_positions(F.col("_windows")), 3))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeats,
    }
    # Leaves through a generator: a filter on measurements would otherwise move below and take them again per word.
    row = F.struct(*[v.cast("long").alias(k) for k, v in measures.items()])
    return hashed.select(*docs.columns, F.inline(F.array(row)))


def with_failures(measured: DataFrame) -> DataFrame:
    """Add ``failures``: the bits of the rules that the measurements fail."""
    bits = [F.when(fails, F.lit(BITS[rule])).otherwise(F.lit(0)) for rule, fails in _rules().items()]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures`` of each row of ``docs`` (doc_id, text)."""
    return with_failures(with_measures(docs.select("doc_id", "text"))).select("doc_id", *MEASURES, "failures")


def fails_policy(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of ``policy``: documents failing it, and those that only it removes."""
    within = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = [F.struct(F.lit(rule).alias("rule"),
                       F.count_if(within.bitwiseAND(F.lit(BITS[rule])) != 0).alias("failed"),
                       F.count_if(within == BITS[rule]).alias("only_this")) for rule in POLICIES[policy]]
    return ledger.agg(F.array(*counts).alias("_rules")).select(F.inline("_rules"))


def keep_good(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their columns as they were."""
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    judged = with_failures(with_measures(docs.select(row, "text")))
    return judged.where(~fails_policy(policy)).select("_row.*")
