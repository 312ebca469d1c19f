"""Reference SQL (DuckDB dialect) for the car jobs whose results are fixed by the data."""

_NUMERIC = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration",
            "model_year", "origin"]
_FLOAT = {"mpg", "displacement", "horsepower", "acceleration"}
_ALL = ["car_id", "car_name", *_NUMERIC]

# One SELECT per column, in table order: rows, nulls, NaNs (floating-point columns only).
AUTOS_MISSING_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*)::BIGINT AS rows, count_if({c} IS NULL)::BIGINT AS nulls, "
    + (f"count_if(isnan({c}))::BIGINT" if c in _FLOAT else "0::BIGINT") + " AS nans FROM autos"
    for c in _ALL)

AUTOS_COLUMN_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    "FROM autos" for c in _NUMERIC)

CAR_MEAN_IMPUTATION = """
WITH m AS (SELECT avg(CASE WHEN NOT isnan(mpg) THEN mpg END) AS mpg_mean,
                  avg(CASE WHEN NOT isnan(horsepower) THEN horsepower END) AS hp_mean FROM autos)
SELECT car_id, mpg, horsepower,
       CASE WHEN mpg IS NULL OR isnan(mpg) THEN mpg_mean ELSE mpg END AS mpg_imputed,
       CASE WHEN horsepower IS NULL OR isnan(horsepower) THEN hp_mean ELSE horsepower END
         AS horsepower_imputed
FROM autos, m
"""


def _scaled(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 "
            f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END"
            f"::DOUBLE AS {c}_scaled")


CAR_FEATURE_SCALING = ("SELECT car_id, "
                       + ", ".join(_scaled(c) for c in ["displacement", "horsepower", "weight",
                                                        "acceleration"])
                       + " FROM autos")
