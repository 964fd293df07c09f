"""Where the kidney-injury study loses its admissions, from all of them to those it clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.plans import aki
from cohortlens.plans.clusters import Study
from cohortlens.session import output_dir
from cohortlens.sources import Tables, write_table

STAGES = ["admitted", "cirrhosis", "measured", "injured", "survived", "anchored", "selected", "clustered"]


def last_stages(admissions: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Admissions with ``reached``, the number of the last stage up to which they were in every one.

    ``members`` maps each stage after the first to the admissions (``hadm_id``, repeats allowed) that fulfil it.
    """
    tagged = reduce(DataFrame.unionByName, [
        df.select("hadm_id", F.lit(number).alias("stage")).distinct() for number, df in enumerate(members.values(), 2)])
    found = tagged.groupBy("hadm_id").agg(F.collect_set("stage").alias("stages"))
    further = F.aggregate(
        F.sequence(F.lit(2), F.lit(len(members) + 1)), F.lit(1),
        lambda at, stage: F.when((at == stage - 1) & F.array_contains("stages", stage), stage).otherwise(at))
    return admissions.join(found, "hadm_id", "left").withColumn("reached", F.coalesce(further, F.lit(1))).drop("stages")


def flow_report(placed: DataFrame, names: list[str]) -> DataFrame:
    """Admissions, patients and hospital deaths left at every stage, and the admissions lost since the stage before."""
    stages = placed.sparkSession.createDataFrame(list(enumerate(names, 1)), "stage int, name string")
    left = placed.select("*", F.explode(F.sequence(F.lit(1), "reached")).alias("stage")).groupBy("stage").agg(
        F.count(F.lit(1)).alias("admissions"), F.countDistinct("subject_id").alias("patients"),
        F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"))
    full = stages.join(left, "stage", "left").fillna(0)
    before = F.lag("admissions").over(Window.orderBy("stage"))  # one row per stage
    return full.withColumn("excluded", F.coalesce(before - F.col("admissions"), F.lit(0)))


def study_cohort_flow(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admissions, patients and deaths left after each exclusion of the kidney-injury study.

    Also writes every excluded admission with the stage that excluded it, as the table ``aki_exclusions``.
    """
    t, study = Tables(spark, root), Study(spark, root)
    criteria = [job(spark, root).select("hadm_id") for job in (
        aki.creatinine_difference_criterion, aki.creatinine_ratio_criterion, aki.urine_rate_criterion)]
    onset = aki.aki_onset(spark, root)
    placed = last_stages(t.admissions.select("hadm_id", "subject_id", "hospital_expire_flag"), {
        "cirrhosis": aki.cirrhosis_admissions(spark, root), "measured": reduce(DataFrame.unionByName, criteria),
        "injured": onset, "survived": aki.survivors(onset, t.patients), "anchored": study.cohort,
        "selected": study.selected(restrict=True), "clustered": study.matrix()})
    path = output_dir(spark, root, out_dir)
    placed = write_table(placed, path + "/aki_last_stages")
    name = F.element_at(F.array(*map(F.lit, STAGES)), F.col("reached") + 1)
    write_table(placed.where(F.col("reached") < len(STAGES)).select("hadm_id", name.alias("excluded_at")), path + "/aki_exclusions")
    return flow_report(placed, STAGES)
