"""A quality score from a sparse set of readable rules.

Shallow trees on labelled documents propose rules: every path from a root is a
conjunction of limits on text statistics. A lasso logistic regression gives most
rules no weight. What is left is compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.statistics import ratios, sampled, statistics
from chainlake.llm.text import given_id, text_key
from chainlake.session import shared_dir

# One limit of a rule: measure, whether it must lie above, limit.
Limit = tuple[str, bool, float]
_NODE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", re.M)


@dataclass(frozen=True)
class RuleScore:
    """Rules with their weights. The score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[tuple[Limit, ...], float], ...] = ()

    def column(self) -> Column:
        """The score, 0 to 1, over the columns of ``statistics``."""
        measures = ratios()
        total = reduce(lambda a, b: a + b, [F.when(_holds(rule, measures), F.lit(weight)).otherwise(F.lit(0.0))
                                            for rule, weight in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Limit, ...], measures: dict[str, Column]) -> Column:
    return reduce(Column.__and__, [measures[m] > limit if above else measures[m] <= limit for m, above, limit in rule])


def tree_rules(text: str, names: list[str]) -> set[tuple[Limit, ...]]:
    """Every path of the trees that Spark prints as ``text``."""
    rules, path = set(), []
    for indent, feature, sign, limit in _NODE.findall(text):
        # Each level of a tree is printed one space further in; trees start at 4.
        del path[len(indent) - 4:]
        path.append((names[int(feature)], sign == ">", float(limit)))
        rules.add(tuple(sorted(path)))
    return rules


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleScore:
    """Learn from rows of ``statistics`` with a ``label`` of 0 or 1.

    Without both labels there is nothing to tell apart: the score is then
    their share of good ones, or 0.5 without any row.
    """
    measures = ratios()
    names = list(measures)
    rows = labelled.select(F.col("label").cast("double").alias("label"), array_to_vector(F.array(*measures.values())).alias("features"),
                           *[c.alias(n) for n, c in measures.items()]).checkpoint()
    good, total = rows.agg(F.sum("label"), F.count("*")).first()
    if not total or good in (0, total):
        share = (good or 0) / total if total else 0.5
        return RuleScore({0.0: -6.0, 1.0: 6.0}.get(share, 0.0))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(
        rows.select("label", "features"))
    rules = sorted(tree_rules(forest.toDebugString, names))
    plain = {n: F.col(n) for n in names}
    held = rows.select("label", array_to_vector(F.array(*[_holds(r, plain).cast("double") for r in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    return RuleScore(float(fitted.intercept), tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients) if w))


def score_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """``doc_id``, ``twin`` and ``score`` of every document: how likely it is a good one.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either, or
    without a document, teach nothing. About ``most_labels`` labelled documents
    are learnt from, chosen by a hash. A null or empty text is scored as a text
    without words. Repeated rows get repeated scores.
    """
    shared_dir(docs.sparkSession)
    counted = statistics(docs).checkpoint()  # the texts are read once
    taught = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max("quality").alias("label"))
    rows = sampled(counted.join(taught, "id"), most_labels)
    model = fit_rules(rows)
    return counted.select(given_id().alias("doc_id"), "twin", model.column().alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    scores = score_quality(docs, labels).where(F.col("score") >= least).select(
        F.col("doc_id").alias("_scored_id"), F.col("twin").alias("_scored_twin")).distinct()
    same = docs["doc_id"].eqNullSafe(scores["_scored_id"]) & (text_key(docs["text"]) == scores["_scored_twin"])
    return docs.join(scores, same, "left_semi")
