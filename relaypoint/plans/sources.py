"""Analytics over the health and staff source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.identity import connected_components
from ..operators.stats import exact_median
from .common import table


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows counted once (null equal to null)."""
    return df.distinct()


def age_band(age):
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < 18, "0-17").when(age < 40, "18-39").when(age < 60, "40-59").otherwise("60+")
    )


def bmi_category(bmi):
    return (
        F.when(bmi.isNull(), F.lit(None).cast("string"))
        .when(bmi < 18.5, "underweight").when(bmi < 25, "normal").when(bmi < 30, "overweight")
        .otherwise("obese")
    )


def diabetes_prevalence_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence by smoking history and age band."""
    h = distinct_rows(table(spark, data_dir, "health_records")).filter(F.col("Diabetes").isNotNull())
    g = h.groupBy(F.col("Smoking_History").alias("smoking_history"), age_band(F.col("Age")).alias("age_band"))
    out = g.agg(
        F.count("*").alias("patients"),
        F.sum(F.when(F.col("Diabetes") == 1, 1).otherwise(0)).cast("bigint").alias("diabetic"),
    )
    return out.withColumn("rate", F.col("diabetic") / F.col("patients"))


def measures_by_diabetes_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means, sample deviations and glucose extremes per diabetes label."""
    h = distinct_rows(table(spark, data_dir, "health_records")).filter(F.col("Diabetes").isNotNull())
    return h.groupBy("Diabetes").agg(
        F.count("*").alias("rows"),
        F.avg("BMI").alias("bmi_mean"), F.stddev_samp("BMI").alias("bmi_stddev"),
        F.avg("HbA1c_Level").alias("hba1c_mean"), F.stddev_samp("HbA1c_Level").alias("hba1c_stddev"),
        F.avg("BloodGlucose_Level").alias("glucose_mean"),
        F.stddev_samp("BloodGlucose_Level").alias("glucose_stddev"),
        F.min("BloodGlucose_Level").alias("glucose_min"), F.max("BloodGlucose_Level").alias("glucose_max"),
    )


def bmi_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and diabetes rate per BMI category and hypertension value."""
    h = distinct_rows(table(spark, data_dir, "health_records"))
    out = h.groupBy(bmi_category(F.col("BMI")).alias("bmi_category"), "Hypertension").agg(
        F.count("*").alias("rows"),
        F.sum(F.when(F.col("Diabetes") == 1, 1).otherwise(0)).cast("bigint").alias("diabetic"),
        F.count("Diabetes").alias("_labelled"),
    )
    return out.withColumn("rate", F.try_divide(F.col("diabetic"), F.col("_labelled")).cast("double")).drop(
        "_labelled"
    )


def hba1c_glucose_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (rank error far below 1%) per diabetes label."""
    h = distinct_rows(table(spark, data_dir, "health_records")).filter(F.col("Diabetes").isNotNull())
    qs = [0.25, 0.5, 0.75]
    out = h.groupBy("Diabetes").agg(
        F.percentile_approx(F.col("HbA1c_Level"), qs, 10000).alias("_h"),
        F.percentile_approx(F.col("BloodGlucose_Level").cast("double"), qs, 10000).alias("_g"),
    )
    names = ["q1", "median", "q3"]
    return out.select(
        "Diabetes",
        *[F.col("_h")[i].alias(f"hba1c_{n}") for i, n in enumerate(names)],
        *[F.col("_g")[i].alias(f"glucose_{n}") for i, n in enumerate(names)],
    )


def source_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient IDs with more than one row, and their number of distinct versions."""
    h = table(spark, data_dir, "health_records")
    versions = h.groupBy(*h.columns).agg(F.count("*").alias("_c"))
    out = versions.groupBy("ID").agg(F.sum("_c").alias("rows"), F.count("*").alias("distinct_versions"))
    return out.filter(F.col("rows") > 1).select("ID", F.col("rows").cast("bigint"), "distinct_versions")


def staff_salary_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and statistics of positive salaries per department."""
    s = distinct_rows(table(spark, data_dir, "staff_records"))
    paid = F.when(F.col("salary") > 0, F.col("salary"))
    stats = s.groupBy("dept").agg(
        F.countDistinct("ID").alias("staff"),
        F.count(paid).alias("paid"),
        F.avg(paid).alias("salary_mean"),
        F.min(paid).alias("salary_min"),
        F.max(paid).alias("salary_max"),
    )
    med = exact_median(s.filter(F.col("salary") > 0), ["dept"], "salary", "salary_median")
    out = stats.join(med, stats["dept"].eqNullSafe(med["dept"]), "left").drop(med["dept"])
    return out.select("dept", "staff", "paid", "salary_mean", "salary_median", "salary_min", "salary_max")


def top_salaries_per_dept(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-paid staff rows per department.

    ``row_number() <= k`` lets Spark keep only the top rows of each group before
    the shuffle, so a large department never meets in one task whole.
    """
    s = distinct_rows(table(spark, data_dir, "staff_records")).filter(
        F.col("dept").isNotNull() & (F.col("salary") > 0)
    )
    w = Window.partitionBy("dept").orderBy(F.col("salary").desc(), F.col("ID").asc(), F.col("name").asc_nulls_first())
    ranked = s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("dept", F.col("rank").cast("int"), "ID", "name", "salary")


_EMAIL = r"^[^\s@]+@[^\s@.]+(\.[^\s@.]+)+\z"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def parse_dob(dob):
    """A date from ``M/D/YYYY`` or ``YYYY-MM-DD`` text; null unless a real date."""
    def build(y, m, d):
        text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
        return F.try_to_date(text, "yyyy-MM-dd")

    mdy = build(F.regexp_extract(dob, _MDY, 3), F.regexp_extract(dob, _MDY, 1), F.regexp_extract(dob, _MDY, 2))
    iso = build(F.regexp_extract(dob, _ISO, 1), F.regexp_extract(dob, _ISO, 2), F.regexp_extract(dob, _ISO, 3))
    return F.when(dob.rlike(_MDY), mdy).when(dob.rlike(_ISO), iso)


def dob_format(dob):
    return F.when(dob.rlike(_MDY), "M/D/YYYY").when(dob.rlike(_ISO), "YYYY-MM-DD")


def staff_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows failing the email, date of birth, salary or name rules."""
    s = table(spark, data_dir, "staff_records")
    email_ok = F.coalesce(F.col("email").rlike(_EMAIL), F.lit(False))
    dob_ok = parse_dob(F.col("DOB")).isNotNull()
    salary_ok = F.coalesce(F.col("salary") > 0, F.lit(False))
    name_ok = F.coalesce(~F.col("name").rlike(r"^\s*$"), F.lit(False))
    failed = F.array_compact(F.array(
        F.when(~dob_ok, "dob"), F.when(~email_ok, "email"), F.when(~name_ok, "name"), F.when(~salary_ok, "salary"),
    ))
    return s.select("ID", failed.alias("failed")).filter(F.size("failed") > 0)


def staff_dob_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows with the DOB text turned into a date and its format named."""
    s = table(spark, data_dir, "staff_records")
    return s.select("ID", "DOB", parse_dob(F.col("DOB")).alias("dob_date"), dob_format(F.col("DOB")).alias("dob_format"))


def _normal_email(email):
    e = F.lower(F.trim(email))
    return F.when(e != "", e)


def _normal_name(name):
    return F.regexp_replace(F.lower(F.trim(name)), r"\s+", " ")


def staff_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff IDs grouped transitively by shared email or by name and birth date."""
    s = table(spark, data_dir, "staff_records").select("ID", "email", "name", "DOB")
    by_email = s.select("ID", F.concat(F.lit("e:"), _normal_email(F.col("email"))).alias("group_key"))
    by_name = s.select(
        "ID",
        F.when(F.col("name").isNotNull() & F.col("DOB").isNotNull() & (F.col("DOB") != ""),
               F.concat(F.lit("n:"), _normal_name(F.col("name")), F.lit("\u0001"), F.col("DOB"))).alias("group_key"),
    )
    memberships = by_email.unionByName(by_name).filter(F.col("group_key").isNotNull())
    return connected_components(memberships, s.select("ID"))


# The same results stated in DuckDB SQL, for the source analytics, over views named after the tables.

PREVALENCE_BY_SMOKING_AND_AGE_SQL = """
WITH h AS (SELECT DISTINCT * FROM health_records)
SELECT Smoking_History AS smoking_history,
       CASE WHEN Age IS NULL THEN NULL WHEN Age < 18 THEN '0-17' WHEN Age < 40 THEN '18-39'
            WHEN Age < 60 THEN '40-59' ELSE '60+' END AS age_band,
       count(*) AS patients,
       sum(CASE WHEN Diabetes = 1 THEN 1 ELSE 0 END) AS diabetic,
       sum(CASE WHEN Diabetes = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS rate
FROM h WHERE Diabetes IS NOT NULL GROUP BY 1, 2
"""

MEASURES_BY_LABEL_SQL = """
WITH h AS (SELECT DISTINCT * FROM health_records)
SELECT Diabetes, count(*) AS rows,
       avg(BMI) AS bmi_mean, stddev_samp(BMI) AS bmi_stddev,
       avg(HbA1c_Level) AS hba1c_mean, stddev_samp(HbA1c_Level) AS hba1c_stddev,
       avg(BloodGlucose_Level) AS glucose_mean, stddev_samp(BloodGlucose_Level) AS glucose_stddev,
       min(BloodGlucose_Level) AS glucose_min, max(BloodGlucose_Level) AS glucose_max
FROM h WHERE Diabetes IS NOT NULL GROUP BY Diabetes
"""

BMI_HYPERTENSION_CROSSTAB_SQL = """
WITH h AS (SELECT DISTINCT * FROM health_records)
SELECT CASE WHEN BMI IS NULL THEN NULL WHEN BMI < 18.5 THEN 'underweight' WHEN BMI < 25 THEN 'normal'
            WHEN BMI < 30 THEN 'overweight' ELSE 'obese' END AS bmi_category,
       Hypertension, count(*) AS rows,
       sum(CASE WHEN Diabetes = 1 THEN 1 ELSE 0 END) AS diabetic,
       CASE WHEN count(Diabetes) = 0 THEN NULL
            ELSE sum(CASE WHEN Diabetes = 1 THEN 1 ELSE 0 END)::DOUBLE / count(Diabetes) END AS rate
FROM h GROUP BY 1, 2
"""

SALARY_BY_DEPT_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff_records)
SELECT dept, count(DISTINCT ID) AS staff,
       count(CASE WHEN salary > 0 THEN 1 END) AS paid,
       avg(CASE WHEN salary > 0 THEN salary END) AS salary_mean,
       median(CASE WHEN salary > 0 THEN salary END)::DOUBLE AS salary_median,
       min(CASE WHEN salary > 0 THEN salary END) AS salary_min,
       max(CASE WHEN salary > 0 THEN salary END) AS salary_max
FROM s GROUP BY dept
"""

TOP_SALARIES_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff_records WHERE dept IS NOT NULL AND salary > 0),
r AS (SELECT dept, row_number() OVER (PARTITION BY dept ORDER BY salary DESC, ID ASC, name ASC NULLS FIRST) AS rank,
             ID, name, salary FROM s)
SELECT dept, rank::INTEGER AS rank, ID, name, salary FROM r WHERE rank <= 3
"""

DUPLICATE_PATIENT_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM health_records GROUP BY ALL)
SELECT ID, sum(c)::BIGINT AS rows, count(*) AS distinct_versions FROM v GROUP BY ID HAVING sum(c) > 1
"""
