"""A quality classifier made of readable rules.

Shallow trees are grown on text statistics; each way from a root to a node is a rule, a conjunction of
thresholds. A lasso-penalized logistic model weighs the rules and drops most of them. What remains is
one Spark column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.tables import kept, read
from starling.llm.text_statistics import FEATURES, feature_columns, labelled_features, with_statistics

# (feature, whether it must exceed the threshold, threshold)
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]


def holds(rule: Rule, features: dict[str, Column]) -> Column:
    """Whether a conjunction of thresholds holds."""
    return reduce(Column.__and__, (features[n] > t if above else features[n] <= t for n, above, t in rule))


def _tree_rules(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The conjunctions on the ways to all nodes below ``node`` of a trained tree."""
    if node.getClass().getSimpleName() != "InternalNode":
        return []
    split, found = node.split(), []
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        way = (*path, (names[split.featureIndex()], above, float(split.threshold())))
        found += [way, *_tree_rules(child, names, way)]
    return found


@dataclass
class RuleEnsemble:
    """Rules with their logistic weights."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, features: dict[str, Column]) -> Column:
        """The probability of label 1 as a column expression over statistics."""
        votes = (F.when(holds(rule, features), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(Column.__add__, votes, F.lit(self.intercept))))


def fit_rules(training: DataFrame, label: str, trees: int = 16, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Fit on a table of ``FEATURES`` and a 0/1 ``label``.

    Without rows every text scores 0.5; with one label only, that label's value decides alone.
    """
    seen = [r[0] for r in training.select(label).distinct().collect()]
    if len(seen) < 2:
        return RuleEnsemble({0.0: -5.0, 1.0: 5.0}[seen[0]] if seen else 0.0, [])
    names = list(FEATURES)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(training)
    forest = RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=5).fit(vectors)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _tree_rules(tree._java_obj.rootNode(), names)))
    columns = {n: F.col(n) for n in names}
    votes = training.select(label, array_to_vector(F.array(*(holds(r, columns).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(votes.cache())
    votes.unpersist()
    return RuleEnsemble(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w])


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return (doc_id, score) of each row; a null text is scored as the empty one, repeated rows each for themselves."""
    counted = with_statistics(docs, keep=["doc_id"])
    features = counted.select("row", *(e.alias(n) for n, e in feature_columns().items()))
    return features.select("row.doc_id", model.score({n: F.col(n) for n in FEATURES}).alias("score"))


def document_quality(spark: SparkSession, root: str, training_rows: int = 20_000) -> DataFrame:
    """Score every document for quality, learning from up to ``training_rows`` labels of two thirds of the ids.

    ``held_out`` marks the third that the model never learns from.
    """
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    training = kept(labelled_features(docs, labels.where(~held_out), "quality", training_rows), "quality-training")
    scored = score_quality(docs, fit_rules(training, "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
