"""DuckDB SQL equivalents of the plate queries."""

from stopline.plans.shared_sql import clean_plate_sql

_READINGS = f"(SELECT DISTINCT crop_id, attempt, pos, confidence, {clean_plate_sql('raw_text')} AS plate FROM ocr_candidates)"

_REGISTERED = f"""(
    SELECT {clean_plate_sql("license_number")} AS plate, count(*) AS n_cars, min(id) AS car, min(car_owner) AS car_owner
    FROM cars WHERE plate IS NOT NULL GROUP BY 1)"""

_STORED = f"""(
    SELECT {clean_plate_sql("license_plate")} AS plate, count(*) AS n_docs
    FROM violation_docs WHERE plate IS NOT NULL GROUP BY 1)"""

CLEAN_PLATES = f"SELECT crop_id, attempt, pos, plate FROM {_READINGS}"


def _best(limit: str) -> str:
    return f"""
    SELECT crop_id, attempt, plate, pos, confidence
    FROM (SELECT crop_id, min(attempt) AS attempt FROM readings GROUP BY 1)
    LEFT JOIN (FROM readings WHERE plate IS NOT NULL AND confidence >= {limit} AND NOT isnan(confidence))
        USING (crop_id, attempt)
    QUALIFY row_number() OVER (PARTITION BY crop_id ORDER BY confidence DESC, pos) = 1"""


BEST_PLATE = f"WITH readings AS {_READINGS} {_best('0.3')}"

MERGE_PLATE_READINGS = f"""
SELECT violation_id,
       CASE WHEN d.license_plate <> '' THEN d.license_plate ELSE coalesce(plate, d.license_plate) END AS license_plate,
       CASE WHEN d.license_plate <> '' THEN 'kept' WHEN plate IS NOT NULL THEN 'filled' ELSE 'unread' END AS outcome
FROM violation_docs d LEFT JOIN ({BEST_PLATE}) ON crop_id = violation_id"""

PLATE_THRESHOLD_SWEEP = (
    f"WITH readings AS {_READINGS}, registered AS {_REGISTERED}\n"
    + "\nUNION ALL\n".join(
        f"""SELECT {percent} AS threshold_pct, count(*) AS n_crops, count(plate) AS n_read, count(n_cars) AS n_registered
    FROM ({_best(f"{percent} / 100")}) LEFT JOIN registered USING (plate)"""
        for percent in range(0, 100, 10)
    )
)

MATCH_PLATES_TO_OWNERS = f"""
SELECT violation_id, plate, coalesce(r.n_cars, 0) AS n_cars,
       CASE WHEN plate IS NULL THEN 'no_plate' WHEN r.n_cars IS NULL THEN 'unregistered'
            WHEN r.n_cars = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       CASE WHEN r.n_cars = 1 THEN car END AS car, CASE WHEN r.n_cars = 1 THEN car_owner END AS car_owner
FROM (SELECT violation_id, {clean_plate_sql("license_plate")} AS plate FROM violation_docs)
LEFT JOIN {_REGISTERED} r USING (plate)"""

FUZZY_PLATE_MATCH = f"""
WITH registered AS MATERIALIZED {_REGISTERED},
     strangers AS MATERIALIZED (FROM {_STORED} ANTI JOIN registered USING (plate))
SELECT s.plate, r.plate AS registered_plate, n_docs, n_cars, car, count(*) OVER (PARTITION BY s.plate) AS n_suggestions
FROM strangers s JOIN registered r ON levenshtein(s.plate, r.plate) = 1"""

PLATE_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE plates AS MATERIALIZED (FROM {_STORED} WHERE length(plate) >= 8),
links AS MATERIALIZED (
    SELECT a.plate AS one, b.plate AS other FROM plates a JOIN plates b ON levenshtein(a.plate, b.plate) = 1),
reach(origin, plate) AS (
    SELECT plate, plate FROM plates UNION SELECT origin, other FROM reach JOIN links ON one = plate)
SELECT origin AS plate, max(n_docs) FILTER (plate = origin) AS n_docs,
       first(plate ORDER BY n_docs DESC, plate) AS canonical_plate, count(*) AS cluster_plates,
       sum(n_docs)::BIGINT AS cluster_docs
FROM reach JOIN plates USING (plate) GROUP BY origin"""

LABELLED_READINGS = f"""
SELECT crop_id, attempt, pos, CASE WHEN crop_id[-1] IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END AS split,
       plate IN (SELECT plate FROM {_REGISTERED}) AS registered
FROM {_READINGS} WHERE plate IS NOT NULL AND confidence BETWEEN 0 AND 1 AND NOT isnan(confidence)"""

PLATE_SHARES = f"SELECT *, n_docs / sum(n_docs) OVER () AS share FROM {_STORED}"
