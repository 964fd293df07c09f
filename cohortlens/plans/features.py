"""Feature building for the kidney-injury cohort: from event extracts to one numeric vector per admission.

Steps (each a query of its own):

1. ``presence_feature_selection``  keep items recorded for enough admissions, then admissions with enough
   of those items (optionally only events up to two days after onset).
2. ``central_tendency_features``   median and sample std per admission and item.
3. ``knn_impute``                  fill missing medians / stds from the five most similar admissions.
4. ``nearest_neighbors``           the five nearest complete admissions of every imputed admission.
5. ``auto_sequence_length`` and ``fixed_length_sequences``  per-item value sequences of one length.
6. ``neighbor_average_fill``       missing sequences as the element-wise mean of the neighbours' ones.
7. ``encoder_feature_matrix``      one flat vector per admission (long form ``(hadm_id, j, value)``).

Everything is grouped by admission (and item); vocabularies (items, feature names) are bounded by the item
catalogue and travel as scalar sub-queries or broadcast tables, never as per-admission data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import micros_between
from cohortlens.operators.cumulative import running_totals_by_entity
from cohortlens.operators.neighbors import knn_fill, nearest
from cohortlens.plans import aki
from cohortlens.session import output_dir
from cohortlens.sources import store, write_table

PRESENCE_THRESHOLD = 0.75
RESTRICT_DAYS = 2
NEIGHBOURS = 5
DAY_US = 86_400_000_000


# ---------------------------------------------------------------- selection


def restrict_to_onset(rows: DataFrame, anchors: DataFrame, days: float = RESTRICT_DAYS) -> DataFrame:
    """Rows at most ``days`` after their admission's onset; admissions without an anchor drop out."""
    joined = rows.join(anchors.select("hadm_id", "restriction_time"), "hadm_id", "inner")
    return joined.where(micros_between("restriction_time", "charttime") <= int(days * DAY_US)).drop(
        "restriction_time"
    )


def presence_select(rows: DataFrame, threshold: float = PRESENCE_THRESHOLD) -> DataFrame:
    """Rows of items present in at least ``threshold`` of admissions and of admissions that have more than
    ``threshold`` of those items.
    """
    pairs = rows.select("hadm_id", "item").distinct()
    n_adm = pairs.agg(F.countDistinct("hadm_id")).scalar()
    # Item table: one row per item of the catalogue, broadcast.
    items = pairs.groupBy("item").agg(F.count("*").alias("__n")).where(F.col("__n") >= threshold * n_adm).select(
        "item"
    )
    n_items = items.agg(F.count("*")).scalar()
    adms = (
        pairs.join(F.broadcast(items), "item", "left_semi").groupBy("hadm_id").agg(F.count("*").alias("__n"))
        .where(F.col("__n") > threshold * n_items).select("hadm_id")
    )
    return rows.join(F.broadcast(items), "item", "left_semi").join(adms, "hadm_id", "left_semi")


class Inputs:
    """The written anchor table and event extract of one data set, each built once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cohort: DataFrame | None = None
        self._extract: DataFrame | None = None
        self._selected: dict = {}
        self._steps: dict = {}

    @property
    def cohort(self) -> DataFrame:
        if self._cohort is None:
            self._cohort = aki.aki_cohort(self.spark, self.root)
        return self._cohort

    @property
    def extract(self) -> DataFrame:
        if self._extract is None:
            self._extract = aki.aki_dataset_extract(self.spark, self.root, cohort=self.cohort)
        return self._extract

    def selected(self, restrict: bool, threshold: float = PRESENCE_THRESHOLD) -> DataFrame:
        """Selected events, written once per job: later steps read them many times (counts, vocabularies)."""
        key = ("restricted" if restrict else "whole", threshold)
        if key not in self._selected:
            rows = self.extract
            if restrict:
                rows = restrict_to_onset(rows, self.cohort)
            picked = presence_select(rows, threshold).select("hadm_id", "item", "charttime", "value")
            self._selected[key] = self.write(picked, f"aki_selected_{key[0]}_{threshold:g}")
        return self._selected[key]

    def imputed(self) -> DataFrame:
        """The kNN-imputed central-tendency matrix (written)."""
        if "imputed" not in self._steps:
            ct = central_tendency(self.selected(restrict=True))
            self._steps["imputed"] = self.write(knn_impute_long(ct), "aki_knn_imputed")
        return self._steps["imputed"]

    def neighbours(self) -> DataFrame:
        """Nearest complete admissions of the imputed ones (written)."""
        if "neighbours" not in self._steps:
            self._steps["neighbours"] = self.write(imputed_neighbors(self.imputed()), "aki_neighbours")
        return self._steps["neighbours"]

    def sequences(self, length: int | None = None) -> DataFrame:
        """Fixed-length per-item sequences of the whole selection (written)."""
        key = ("sequences", length)
        if key not in self._steps:
            rows = self.selected(restrict=False)
            n = length if length is not None else sequence_length(rows).scalar()
            self._steps[key] = self.write(fixed_sequences(rows, n), "aki_sequences")
        return self._steps[key]

    def filled(self) -> DataFrame:
        """Sequences with missing items filled from neighbours (written)."""
        if "filled" not in self._steps:
            self._steps["filled"] = self.write(neighbor_fill(self.sequences(), self.neighbours()), "aki_filled")
        return self._steps["filled"]

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table of this job (replacing an earlier run) and read it back."""
        return write_table(df, output_dir(self.spark, self.root) + "/" + name)


def presence_feature_selection(spark: SparkSession, root: str, restrict: bool = False,
                               threshold: float = PRESENCE_THRESHOLD) -> DataFrame:
    """Extract rows of well-covered items and well-covered admissions (optionally only up to two days after onset)."""
    return Inputs(spark, root).selected(restrict, threshold)


# ---------------------------------------------------------------- central tendency and imputation


def central_tendency(rows: DataFrame) -> DataFrame:
    """Exact median and sample std per (hadm_id, item); groups are one admission's readings of one item."""
    return rows.groupBy("hadm_id", "item").agg(
        F.median("value").alias("median"), F.stddev_samp("value").alias("std")
    )


def central_tendency_features(spark: SparkSession, root: str) -> DataFrame:
    """Median and sample standard deviation per admission and item of the selected events."""
    return central_tendency(Inputs(spark, root).selected(restrict=True))


def tendency_long(ct: DataFrame) -> DataFrame:
    """``(hadm_id, feature, value)`` with features ``<item>_MEDIAN`` and ``<item>_STD``; nulls kept."""
    return ct.select(
        "hadm_id",
        F.explode(F.array(
            F.struct(F.concat("item", F.lit("_MEDIAN")).alias("feature"), F.col("median").alias("value")),
            F.struct(F.concat("item", F.lit("_STD")).alias("feature"), F.col("std").alias("value")),
        )).alias("c"),
    ).select("hadm_id", "c.feature", "c.value")


def vectors(long: DataFrame, vocab, entity: str = "hadm_id", key: str = "feature", value: str = "value") -> DataFrame:
    """``(id, vec)``: per entity, values in ``vocab`` order (a sorted array column); missing entries NaN.

    Each entity's values become a map on its own partition; the vocabulary is expanded next to it and the
    vector is gathered again by the same key, so the expansion adds no shuffle.
    """
    per = long.groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct(key, F.col(value).cast("double")))).alias("__m")
    )
    cells = per.select(entity, "__m", F.posexplode(vocab).alias("__p", "__k")).select(
        entity, "__p", F.coalesce(F.col("__m")[F.col("__k")], F.lit(float("nan"))).alias("__v")
    )
    vec = F.transform(F.array_sort(F.collect_list(F.struct("__p", "__v"))), lambda s: s["__v"])
    return cells.groupBy(entity).agg(vec.alias("vec")).select(F.col(entity).alias("id"), "vec")


def knn_impute_long(ct: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Full matrix ``(hadm_id, feature, value, imputed)`` with missing cells filled from neighbours."""
    long = store(tendency_long(ct), "tendency")  # exact medians are costly and read several times
    vocab = long.agg(F.array_sort(F.collect_set("feature"))).scalar()
    vec = vectors(long, vocab)
    fills = knn_fill(vec, k).select(
        F.col("id").alias("hadm_id"), F.element_at(vocab, F.col("feature") + 1).alias("feature"),
        F.col("value").alias("__fill"),
    )
    grid = long.select("hadm_id").distinct().select("hadm_id", F.explode(vocab).alias("feature"))
    observed = long.where(F.col("value").isNotNull())
    return (
        grid.join(observed, ["hadm_id", "feature"], "left").join(fills, ["hadm_id", "feature"], "left")
        .select("hadm_id", "feature", F.coalesce("value", "__fill").alias("value"),
                (F.col("value").isNull() & F.col("__fill").isNotNull()).alias("imputed"))
    )


def knn_impute(spark: SparkSession, root: str) -> DataFrame:
    """Every central-tendency feature per admission, missing ones filled from the five most similar admissions."""
    return Inputs(spark, root).imputed()


def imputed_neighbors(imputed: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For admissions with an imputed cell: the ``k`` nearest admissions that had no missing cell."""
    vocab = imputed.agg(F.array_sort(F.collect_set("feature"))).scalar()
    per = imputed.groupBy("hadm_id").agg(
        F.max(F.col("imputed").cast("int")).alias("__imp"),
        F.max(F.when(F.col("value").isNull() | F.col("imputed"), 1).otherwise(0)).alias("__missing"),
    )
    all_vec = vectors(imputed, vocab)
    queries = all_vec.join(per.where(F.col("__imp") == 1).select(F.col("hadm_id").alias("id")), "id", "left_semi")
    candidates = all_vec.join(per.where(F.col("__missing") == 0).select(F.col("hadm_id").alias("id")), "id",
                              "left_semi")
    return nearest(queries, candidates, k).select(F.col("id").alias("hadm_id"), "rank", "neighbor", "distance")


def nearest_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest complete admissions (Euclidean) of every admission that had a missing feature."""
    return Inputs(spark, root).neighbours()


# ---------------------------------------------------------------- sequences


def sequence_length(rows: DataFrame) -> DataFrame:
    """One row: floor(max over items of floor(max readings per admission / 2) / 2)."""
    per = rows.groupBy("item", "hadm_id").agg(F.count("*").alias("n"))
    per_item = per.groupBy("item").agg(F.floor(F.max("n") / 2).alias("c"))
    return per_item.agg(F.floor(F.max("c") / 2).cast("int").alias("sequence_length"))


def auto_sequence_length(spark: SparkSession, root: str) -> DataFrame:
    """The per-item sequence length derived from how many readings admissions have."""
    return sequence_length(Inputs(spark, root).selected(restrict=False))


def fixed_sequences(rows: DataFrame, length) -> DataFrame:
    """Per (hadm_id, item): values by (charttime, value), the first ``length`` kept, right-padded with 0."""
    # Positions per (admission, item) from day-bucketed running counts: a hot pair is not one task.
    ranked = running_totals_by_entity(rows, ["hadm_id", "item"], "charttime", ["charttime", "value"], [],
                                      count_as="__k")
    head = ranked.where(F.col("__k") <= length)
    seq = F.transform(F.array_sort(F.collect_list(F.struct("__k", "value"))), lambda s: s["value"])
    grouped = head.groupBy("hadm_id", "item").agg(seq.alias("__s"))
    pad = F.array_repeat(F.lit(0.0), (F.lit(length) - F.size("__s")).cast("int"))
    return grouped.select("hadm_id", "item", F.concat("__s", pad).alias("seq"))


def fixed_length_sequences(spark: SparkSession, root: str, length: int | None = None) -> DataFrame:
    """Per admission and item, values in time order cut or zero-padded to one length."""
    return Inputs(spark, root).sequences(length)


def neighbor_fill(seqs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Observed sequences (filled false) plus, for admissions with neighbours, each lacking item's sequence as
    the element-wise mean of its neighbours' sequences (filled true)."""
    # The item vocabulary (bounded by the item catalogue) as a scalar sub-query.
    items = seqs.agg(F.collect_set("item")).scalar()
    wanted = neighbours.select("hadm_id").distinct().select("hadm_id", F.explode(items).alias("item"))
    lacking = wanted.join(seqs.select("hadm_id", "item"), ["hadm_id", "item"], "left_anti")
    donors = neighbours.select("hadm_id", "neighbor").join(
        seqs.select(F.col("hadm_id").alias("neighbor"), "item", "seq"), "neighbor", "inner"
    ).join(lacking, ["hadm_id", "item"], "left_semi")
    summed = donors.groupBy("hadm_id", "item").agg(F.collect_list("seq").alias("__ss"))
    first = F.col("__ss")[0]
    total = F.aggregate(
        F.slice("__ss", 2, 1 << 30), first, lambda acc, s: F.zip_with(acc, s, lambda a, b: a + b)
    )
    mean = F.transform(total, lambda v: v / F.size("__ss"))
    filled = summed.select("hadm_id", "item", mean.alias("seq"), F.lit(True).alias("filled"))
    return seqs.select("hadm_id", "item", "seq", F.lit(False).alias("filled")).unionByName(filled)


def neighbor_average_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every admission with neighbours gets a sequence for every item: observed or its neighbours' mean."""
    return Inputs(spark, root).filled()


# ---------------------------------------------------------------- encoder matrix


def feature_matrix(filled: DataFrame, imputed: DataFrame) -> DataFrame:
    """``(hadm_id, j, value)``: sequences in item order, then imputed features in name order; all-zero
    columns dropped and renumbered; admissions with any null / NaN / infinite entry dropped."""
    n_items = filled.agg(F.countDistinct("item")).scalar()
    complete = filled.groupBy("hadm_id").agg(F.count("*").alias("__n")).where(F.col("__n") == n_items).select(
        "hadm_id"
    )
    length = filled.agg(F.max(F.size("seq"))).scalar()
    # Position tables: one row per item / feature name, broadcast.
    item_pos = filled.select("item").distinct().withColumn(
        "__i", F.row_number().over(Window.orderBy("item")) - 1
    )
    feat_pos = imputed.select("feature").distinct().withColumn(
        "__f", F.row_number().over(Window.orderBy("feature")) - 1
    )
    seq_cells = filled.join(complete, "hadm_id", "left_semi").join(F.broadcast(item_pos), "item").select(
        "hadm_id", F.posexplode("seq").alias("__p", "value"), "__i"
    ).select("hadm_id", (F.col("__i") * length + F.col("__p")).alias("j0"), "value")
    n_seq = n_items * length
    # Every complete admission gets every feature cell; one without an imputed value holds null.
    names = feat_pos.agg(F.collect_list("feature")).scalar()
    feat_grid = complete.select("hadm_id", F.explode(names).alias("feature"))
    feat_cells = feat_grid.join(imputed.select("hadm_id", "feature", "value"), ["hadm_id", "feature"], "left").join(
        F.broadcast(feat_pos), "feature"
    ).select("hadm_id", (n_seq + F.col("__f")).alias("j0"), "value")
    cells = seq_cells.unionByName(feat_cells)
    keep_cols = cells.groupBy("j0").agg(F.max(F.when(F.col("value").isNull() | (F.col("value") != 0), 1)
                                              .otherwise(0)).alias("__nz")).where(F.col("__nz") == 1).select("j0")
    renumber = keep_cols.withColumn("j", (F.row_number().over(Window.orderBy("j0")) - 1).cast("int"))
    kept = cells.join(F.broadcast(renumber), "j0", "inner")
    bad = kept.where(F.col("value").isNull() | F.isnan("value") | (F.abs("value") == float("inf"))).select(
        "hadm_id"
    ).distinct()
    return kept.join(bad, "hadm_id", "left_anti").select(
        "hadm_id", "j", F.col("value").cast("double").alias("value")
    )


def encoder_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One flat numeric feature vector per admission (long form), ready for decomposition and clustering."""
    inputs = Inputs(spark, root)
    return feature_matrix(inputs.filled(), inputs.imputed())
