"""Joins of the person list (``people``) with their places (``places``) on id.

Output rows are ``id, name, location``. In the outer joins a missing side
is filled with the four-letter text ``NULL``; a present side's null field
stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins as J
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

MISSING = "NULL"


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "people"), read_table(spark, data_dir, "places")


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per id with every name and place known for it.

    Rows without an id belong to nobody; they are written to a table of their
    own in the work folder.
    """
    people, places = _sides(spark, data_dir)
    entries = people.select("id", "name", F.lit(None).cast("string").alias("location")).unionByName(
        places.select("id", F.lit(None).cast("string").alias("name"), "location"))
    entries.where("id IS NULL").write.parquet(work_dir(spark, "entries-without-id"))
    return (entries.where("id IS NOT NULL").groupBy("id")
            .agg(F.sort_array(F.collect_set("name")).alias("names"),
                 F.sort_array(F.collect_set("location")).alias("locations")))


PERSON_DIRECTORY_SQL = """
SELECT id, coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names,
       coalesce(list_sort(list(DISTINCT location) FILTER (WHERE location IS NOT NULL)), []) AS locations
FROM (SELECT id, name, NULL::VARCHAR AS location FROM people UNION ALL SELECT id, NULL, location FROM places)
WHERE id IS NOT NULL GROUP BY id
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    p, l = _sides(spark, data_dir)
    return J.join(p, l, "id", "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    p, l = _sides(spark, data_dir)
    return J.join(p, l, "id", "left", fill=MISSING)


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    p, l = _sides(spark, data_dir)
    return J.join(p, l, "id", "right", fill=MISSING)


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    p, l = _sides(spark, data_dir)
    return J.join(p, l, "id", "full", fill=MISSING)


def join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join forced to shuffle both sides by id and merge sorted runs."""
    p, l = _sides(spark, data_dir)
    return J.join(p, l, "id", "inner", strategy="merge")


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sending the people side to every task (size-checked)."""
    p, l = _sides(spark, data_dir)
    return J.join(p, l, "id", "inner", strategy="broadcast")


def join_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join where a function of both whole rows builds the output."""
    p, l = _sides(spark, data_dir)

    def build(person, place):
        matched = place.isNotNull()
        return [person["id"].alias("id"), person["name"].alias("name"),
                F.when(matched, place["location"]).otherwise(F.lit(MISSING)).alias("location"),
                matched.alias("matched")]

    return J.join_with(p, l, "id", build, how="left")


def write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inner join as ``id name location`` lines and read them back."""
    from rivulet.session import work_dir
    from rivulet.sources.sinks import read_text_lines
    from rivulet.sources.sinks import write_delimited as write
    folder = work_dir(spark, "join-text")
    write(join_inner(spark, data_dir), folder, ["id", "name", "location"], sep=" ")
    return read_text_lines(spark, folder)


def people_without_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose id has no place at all (null ids are always listed)."""
    p, l = _sides(spark, data_dir)
    return J.without_partner(p, l, "id")


# --- The same results stated as plain SQL -------------------------------------

JOIN_INNER_SQL = """
SELECT p.id, p.name, l.location FROM people p JOIN places l ON p.id = l.id
"""

JOIN_LEFT_SQL = """
SELECT p.id, p.name, CASE WHEN l.id IS NULL THEN 'NULL' ELSE l.location END AS location
FROM people p LEFT JOIN places l ON p.id = l.id
"""

JOIN_RIGHT_SQL = """
SELECT l.id, CASE WHEN p.id IS NULL THEN 'NULL' ELSE p.name END AS name, l.location
FROM people p RIGHT JOIN places l ON p.id = l.id
"""

JOIN_FULL_SQL = """
SELECT CASE WHEN p.id IS NOT NULL AND l.id IS NOT NULL THEN p.id
            WHEN p.rid IS NOT NULL THEN p.id ELSE l.id END AS id,
       CASE WHEN p.rid IS NULL THEN 'NULL' ELSE p.name END AS name,
       CASE WHEN l.rid IS NULL THEN 'NULL' ELSE l.location END AS location
FROM (SELECT *, 1 AS rid FROM people) p FULL JOIN (SELECT *, 1 AS rid FROM places) l
  ON p.id = l.id
"""

JOIN_WITH_SQL = """
SELECT p.id, p.name, CASE WHEN l.rid IS NULL THEN 'NULL' ELSE l.location END AS location,
       l.rid IS NOT NULL AS matched
FROM people p LEFT JOIN (SELECT *, 1 AS rid FROM places) l ON p.id = l.id
"""

WRITE_DELIMITED_SQL = """
SELECT coalesce(CAST(p.id AS VARCHAR), '') || ' ' || coalesce(p.name, '') || ' '
       || coalesce(l.location, '') AS line
FROM people p JOIN places l ON p.id = l.id
"""

PEOPLE_WITHOUT_PLACE_SQL = """
SELECT p.id, p.name FROM people p
WHERE NOT EXISTS (SELECT 1 FROM places l WHERE l.id = p.id)
"""
