"""Quality rules learned as an ordered decision list of readable thresholds.

Rules are learned one after the other. Each grows by adding the threshold that best separates bad
texts from good ones, is cut back on rows it has not seen, and then takes its bad texts out of the rest.
The list becomes ordered Spark conditional expressions: the first rule that holds rejects a text, and a
text that no rule describes is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.rule_ensemble import Condition, Rule, holds
from starling.llm.tables import read
from starling.llm.text_statistics import FEATURES, feature_columns, labelled_features, with_statistics

# Rejecting needs evidence: a rule must be right this often on rows it did not grow on.
PRECISION = 0.98
SUPPORT = 3


def _meets(rows: pd.DataFrame, rule: Rule) -> np.ndarray:
    found = np.ones(len(rows), bool)
    for name, above, threshold in rule:
        values = rows[name].to_numpy()
        found &= values > threshold if above else values <= threshold
    return found


def _best_condition(rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain for the bad rows among ``rows``."""
    best, chosen = 1e-9, None
    before = np.log2(bad.mean())
    for name in FEATURES:
        order = np.argsort(rows[name].to_numpy(), kind="stable")
        values, hits = rows[name].to_numpy()[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        for above in (False, True):
            p = hits[-1] - hits[cuts] if above else hits[cuts]
            total = len(values) - 1 - cuts if above else cuts + 1
            gain = p * (np.log2(np.maximum(p, 1e-9) / total) - before)
            if len(gain) and gain.max() > best:
                at = cuts[int(gain.argmax())]
                best, chosen = float(gain.max()), (name, above, float((values[at] + values[at + 1]) / 2))
    return best, chosen


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, longest: int = 4) -> list[Rule]:
    """Learn the rules that reject, in order, from ``FEATURES`` of texts and whether each is bad."""
    unseen = np.arange(len(rows)) % 3 == 0  # rules are cut back and judged on every third row
    left, rules = np.ones(len(rows), bool), []
    while (bad & left & ~unseen).any():
        inside, rule = left & ~unseen, ()
        while len(rule) < longest and not bad[inside].all():
            condition = _best_condition(rows[inside], bad[inside])[1]
            if condition is None:
                break
            rule = (*rule, condition)
            inside = left & ~unseen & _meets(rows, rule)

        def worth(candidate: Rule) -> tuple[float, int]:
            judged = bad[left & unseen & _meets(rows, candidate)]
            return (judged.mean(), -len(candidate)) if len(judged) >= SUPPORT else (0.0, 0)

        if not rule:
            break
        rule = max((rule[:size] for size in range(1, len(rule) + 1)), key=worth)
        if worth(rule)[0] < PRECISION:
            break
        rules.append(rule)
        left &= ~_meets(rows, rule)
    return rules


def verdict(rules: list[Rule], features: dict[str, Column]) -> Column:
    """The number of the first rule that rejects a text, from 1; 0 if none does."""
    chosen = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(holds(rule, features), F.lit(number)).otherwise(chosen)
    return chosen


def fit_decision_list(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> list[Rule]:
    """Learn from up to ``training_rows`` documents with a quality label; without labels no rule results."""
    rows = labelled_features(docs, labels, "quality", training_rows).toPandas()
    rows = rows.sort_values(list(rows.columns), kind="stable", ignore_index=True)  # whatever order rows came in
    rows = rows.sample(frac=1.0, random_state=7, ignore_index=True)
    return learn_rules(rows, rows["quality"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule], keep: list[str] | None = None) -> DataFrame:
    """Return (row, the statistics, base_failed, rule, kept) for each row of ``docs``.

    A text fails the base checks with fewer than 10 words, or when repeated 5-word windows hold over a
    fifth of its words. Others are kept unless a rule rejects them. A null text counts as empty and fails.
    """
    counted = with_statistics(docs, keep=keep)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counted.select("*", base_failed.alias("base_failed"), verdict(rules, feature_columns()).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged; the rules are learned from its labelled documents."""
    return judge(docs, fit_decision_list(docs, labels)).where("kept").select("row.*")


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read(spark, root, "documents")
    judged = judge(docs, fit_decision_list(docs, read(spark, root, "labels")), keep=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "rule")
