"""Quality rules learned from labelled documents, applied as one Spark expression.

Text statistics feed a decision list: ordered rules, each a conjunction of thresholds such
as ``symbol_share > 0.12 AND repeated_share > 0.3``, the first match rejecting a document.
Rules are learned by sequential covering.  A rule grows threshold by threshold on two
thirds of the labelled documents, is pruned on the rest, and stays only if it is precise
there; the documents it covers then leave the training set.  Every step asks Spark for
the label counts of each statistic's bins, so the driver sees only those counts.

Statistics, learning and application use Spark's own functions throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.llm.corpus import stored, table, text_hash, without_rows

SYMBOLS = "#*$%&|<>"


def _with(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice among ``words``."""
    n = F.size(words)
    windows = F.when(n < 3, F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(F.transform(
        F.slice(words, 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    ))

    def places(found: Column) -> Column:
        """Positions of windows that equal a neighbour in sorted order."""
        twice = F.filter(found, lambda x, k: (x["h"] == F.get(found, k - 1)["h"]) | (x["h"] == F.get(found, k + 1)["h"]))
        return F.transform(twice, lambda x: x["i"])

    def covered(start: Column) -> Column:
        return F.size(F.array_union(F.array_union(start, F.transform(start, lambda i: i + 1)), F.transform(start, lambda i: i + 2)))

    return _with(F.sort_array(windows), lambda found: covered(places(found)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and counts over each whole text: words, characters, symbols, repeats, capitals, stops and lines."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(), text.alias("text"), words.alias("words"), lines.alias("lines"))
    length = lambda c: F.length(c).cast("long")
    return split.select(
        "doc_id", "text_hash",
        F.size("words").cast("long").alias("n_words"),
        length(F.translate("text", "\t\n\x0b\x0c\r ", "")).alias("word_chars"),
        (length(F.col("text")) - length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        (length(F.col("text")) - length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_capitals"),
        (length(F.col("text")) - length(F.translate("text", ".!?", ""))).alias("n_stops"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def measures() -> dict[str, Column]:
    """The statistics that rules test, as expressions over the counts; 0 for an empty text."""
    return {
        "word_length": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "word_chars"),
        "capital_share": _share("n_capitals", "word_chars"),
        "stop_share": _share("n_stops", "n_words"),
        "repeated_line_share": _share("n_dup_lines", "n_lines"),
        "repeated_word_share": _share("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Test:
    """``measure > threshold``, or ``<=`` if not ``above``."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Test, ...]


def rule_condition(rule: Rule) -> Column:
    """True where every test of the rule holds."""
    out = F.lit(True)
    for test in rule:
        value = F.col(test.measure)
        out = out & (value > test.threshold if test.above else value <= test.threshold)
    return out


def first_match(rules: list[Rule]) -> Column:
    """The decision list as one expression: the text of the first rule that holds, else null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule_condition(rule), F.lit(" AND ".join(map(str, rule)))).otherwise(out)
    return out


def _precision(bad: float, good: float) -> float:
    return (bad + 0.5) / (bad + good + 1)


def learn_rules(
    labelled: DataFrame, bins: int = 50, longest: int = 3, most_rules: int = 12, precision: float = 0.9
) -> list[Rule]:
    """An ordered list of rules that recognise ``bad`` documents.

    ``labelled`` has a column for each measure, ``bad`` (boolean) and ``doc_id``.  Thresholds
    come from ``bins`` quantiles.  A rule has at most ``longest`` tests and is kept if its
    precision on documents it wasn't grown on, with half a document added on either side,
    reaches ``precision``.  Without labels there are no rules.
    """
    names = list(measures())
    marks = [i / bins for i in range(1, bins)]
    # Quantiles of bad documents and of good ones: either may be rare.
    cuts = labelled.groupBy("bad").agg(*(F.percentile_approx(n, marks, 10_000).alias(n) for n in names)).collect()
    cuts = {n: sorted({x for row in cuts for x in row[n] or []}) for n in names}
    if not any(cuts.values()):
        return []
    bin_of = lambda n: F.size(F.filter(F.array(*map(F.lit, cuts[n])), lambda t: F.col(n) > t))
    data = stored(
        labelled.select(
            *names, "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
            F.array(*(bin_of(n) for n in names)).alias("bins"),
        ),
        "labelled-statistics",
    )

    def best_test(covered: DataFrame) -> tuple[float, Test] | None:
        counts = covered.select("bad", F.posexplode("bins").alias("measure", "bin")).groupBy("measure", "bin").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
        )
        table = {n: [[0, 0] for _ in range(len(cuts[n]) + 1)] for n in names}
        for measure, bin_, bad, good in counts.collect():
            table[names[measure]][bin_] = [bad, good]
        found = []
        for name, rows in table.items():
            total = [sum(r[0] for r in rows), sum(r[1] for r in rows)]
            low = [0, 0]
            for threshold, (bad, good) in zip(cuts[name], rows):
                low = [low[0] + bad, low[1] + good]
                for above, (b, g) in ((False, low), (True, [total[0] - low[0], total[1] - low[1]])):
                    # Prefer tests that keep bad documents and shed good ones.
                    gain = b * (_precision(b, g) - _precision(*total))
                    found.append((gain, b, Test(name, above, float(threshold))))
        gain, _, test = max(found, key=lambda x: (x[0], x[1]))
        return (gain, test) if gain > 0 else None

    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = data
        for rule in rules:
            left = left.where(~rule_condition(rule))
        rule: Rule = ()
        while len(rule) < longest and (found := best_test(left.where(~F.col("held") & rule_condition(rule)))):
            rule += (found[1],)
        if not rule:
            break
        # Shorter versions of the rule may do better on documents it has not seen.
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        seen = left.where("held").agg(
            *(F.count_if(F.col("bad") & rule_condition(p)) for p in prefixes), *(F.count_if(~F.col("bad") & rule_condition(p)) for p in prefixes)
        ).first()
        scored = [(bad, -k, _precision(bad, good)) for k, (bad, good) in enumerate(zip(seen[: len(prefixes)], seen[len(prefixes) :]))]
        good_enough = [s for s in scored if s[2] >= precision]
        if not good_enough:
            break
        rules.append(prefixes[-max(good_enough)[1]])
    return rules


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``quality`` 0 or 1) names some good and bad documents to learn
    from; other labels are ignored.  Returns the counts of ``text_statistics``,
    ``base_failed`` (under 50 words, or over half the words in repeated 3-word windows),
    ``rule`` (the learned rule that rejects the document, if any) and ``kept``.  A null text
    counts as empty, so it fails the base test.  Repeated rows are judged alike; other
    columns are ignored; an empty table gives no rows.
    """
    statistics = stored(text_statistics(docs), "statistics")
    measured = statistics.withColumns(measures())
    known = labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.min("quality") == 0).alias("bad"))
    base_failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    rules = learn_rules(measured.where(~base_failed).join(known, "doc_id"))
    judged = measured.withColumn("base_failed", base_failed).withColumn("rule", first_match(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*measures())


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are judged bad. Rows that share a ``doc_id``, or have none, are judged by their own texts."""
    return without_rows(docs, judge_documents(docs, labels).where("NOT kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    judged = judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
