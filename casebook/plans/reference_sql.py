"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete statement over the input tables registered as
views under their own names (``conviction_records``, ``victim_records``,
``census_extract``, ...).  The statements are written for clarity, not
speed: a global ``row_number`` numbers the records and one window per
statute fills labels.  The test suite runs them with DuckDB and compares the
results with the Spark jobs.
"""

from __future__ import annotations

AS_OF = "DATE '2025-01-01'"

# Unicode white space (what Java's (?U)\s matches) as an RE2 class.
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    """Lower-case, then capitalise the first character of every word."""
    return (
        "array_to_string(list_transform(regexp_extract_all(lower("
        + x
        + r"), '[\pL\pN_]+(?:[''.][\pL\pN_]+)*|[^\pL\pN_]', 0), lambda w: upper(w[1]) || w[2:]), '')"
    )


_STATUTE = rf"RS{_WS}*[0-9:.A-Za-z]+(?:\([A-Za-z0-9]+\))*[0-9A-Za-z]*"


def _parish(x: str) -> str:
    p = f"coalesce({_title(x)}, 'NA') || ' Parish'"
    for bad, good in (("The", "the"), ("St ", "St. "), ("Desoto", "De Soto"), ("Vermillion", "Vermilion")):
        p = f"replace({p}, '{bad}', '{good}')"
    return p


def _etl(source: str, file_col: str, person: str, person_typed: str) -> str:
    """CTEs ``rec``, ``pieces``, ``segments``, ``codes``, ``charges``, ``sentences``, ``people``."""
    return f"""
rec AS (
  SELECT row_number() OVER (ORDER BY {file_col}, line_no) AS id, {file_col} AS source_file, line_no,
         nullif(jdc, '') AS jdc, nullif(parish, '') AS parish,
         CASE WHEN regexp_full_match({_trim("replace(nullif(nullif(age, ''), 'Invalid date'), 'years', '')")},
                                     '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST({_trim("replace(nullif(age, ''), 'years', '')")} AS DOUBLE) END AS age,
         {person_typed},
         nullif(charge, '') AS charge
  FROM {source}
),
sent AS (
  SELECT id, unnest(l) AS stext, generate_subscripts(l, 1) AS sentence_id
  FROM (SELECT id, string_split(replace(replace({_trim('charge')},
          'RS 14:27 RS 14:61.1 Attempt First Degree Robbery', 'RS 14:27 Attempt, RS 14:61.1 First Degree Robbery'),
          'RS 14:81 (27)', 'RS 14:81(27)'), ',') AS l FROM rec WHERE charge IS NOT NULL)
),
raw_pieces AS (
  SELECT id, sentence_id, unnest(l) AS ptext, generate_subscripts(l, 1) AS piece
  FROM (SELECT id, sentence_id, string_split(stext, '/') AS l FROM sent)
),
pieces AS (
  SELECT id, CAST(sentence_id AS BIGINT) AS sentence_id, CAST(piece AS BIGINT) AS piece,
         regexp_replace(regexp_replace(regexp_replace(replace(t, '""', ''), '^([0-9])', 'RS \\1'),
                        '^(Rs|rs|rS)', 'RS'), '^RS:', 'RS') AS text
  FROM (SELECT *, {_trim('ptext')} AS t FROM raw_pieces)
  WHERE t <> '' AND t <> '""'
),
flagged AS (
  SELECT *, sum(CASE WHEN starts_with(text, 'RS') THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY sentence_id, piece ROWS UNBOUNDED PRECEDING) AS rs_flag
  FROM pieces
),
segments AS (
  SELECT f.id, CAST(f.rs_flag AS BIGINT) AS rs_flag, min(f.sentence_id) AS sentence_id,
         string_agg(f.text, ', ' ORDER BY f.sentence_id, f.piece) AS charge
  FROM flagged f GROUP BY f.id, f.rs_flag
),
codes AS (
  SELECT s.*, nullif(regexp_extract(charge, '{_STATUTE}', 0), '') AS state_crime_id,
         replace({_title("nullif(" + _trim("regexp_replace(regexp_replace(charge, '" + _STATUTE + "', ''), '[-—]', '', 'g')") + ", '')")},
                 'Ii', 'II') AS charge_clean
  FROM segments s
),
filled AS (
  SELECT *, coalesce(charge_clean,
           first_value(charge_clean IGNORE NULLS) OVER (PARTITION BY state_crime_id ORDER BY id, rs_flag
                                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
           last_value(charge_clean IGNORE NULLS) OVER (PARTITION BY state_crime_id ORDER BY id, rs_flag
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS f
  FROM codes
),
charges AS (
  SELECT c.id, c.sentence_id, c.rs_flag, {", ".join("r." + p for p in person.split(", "))},
         coalesce(c.state_crime_id, 'NA') || ' ' || coalesce(c.f, 'NA') AS charge,
         c.state_crime_id, coalesce(c.f, 'NA') AS charge_clean_full, c.charge_clean
  FROM filled c JOIN rec r USING (id)
),
sentences AS (
  SELECT id, sentence_id, {", ".join(f"any_value({p}) AS {p}" for p in person.split(", "))},
         string_agg(charge, '; ' ORDER BY rs_flag) AS charge,
         string_agg(coalesce(state_crime_id, 'NA'), '; ' ORDER BY rs_flag) AS state_crime_id,
         string_agg(charge_clean_full, '; ' ORDER BY rs_flag) AS charge_clean_full
  FROM charges GROUP BY id, sentence_id
),
people AS (
  SELECT id, {", ".join(f"any_value({p}) AS {p}" for p in person.split(", "))},
         string_agg(charge, ' / ' ORDER BY charge_clean_full, sentence_id) AS charge,
         string_agg(state_crime_id, ' / ' ORDER BY charge_clean_full, sentence_id) AS state_crime_id,
         string_agg(charge_clean_full, ' / ' ORDER BY charge_clean_full, sentence_id) AS charge_clean_full
  FROM sentences GROUP BY id
)"""


_CONVICTION_DATE = (
    "try_strptime(nullif(regexp_extract(nullif(conviction_date, ''), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), ''),"
    " '%m/%d/%Y')::DATE AS conviction_date"
)
_VICTIM_FLAG = (
    "CAST(CASE WHEN victim_crime = 'Yes' THEN 1 WHEN victim_crime = 'No' THEN 0 END AS INTEGER) AS victim_crime"
)

POPULATION_CTE = """
population AS (
  SELECT GEOID AS geoid, split_part(NAME, ', ', 1) AS parish, estimate
  FROM census_extract
  WHERE variable = 'B01003_001' AND year = 2023 AND survey = 'acs5' AND state_code = 'LA' AND geography = 'county'
)"""

CONVICTION_TABLES_CTE = "WITH " + _etl(
    "conviction_records", "source_file", "jdc, parish, age, conviction_date", _CONVICTION_DATE
)
VICTIM_TABLES_CTE = "WITH " + _etl("victim_records", "source_file", "jdc, parish, age, victim_crime", _VICTIM_FLAG)

_BAND = """CASE WHEN {e} <= 10000 THEN '< 10k' WHEN {e} <= 20000 THEN '10k - 20k' WHEN {e} <= 50000 THEN '20k - 50k'
            WHEN {e} <= 100000 THEN '50k - 100k' WHEN {e} > 100000 THEN '> 100k' END"""
_BAND_ORDER = """CAST(CASE WHEN {e} <= 10000 THEN 1 WHEN {e} <= 20000 THEN 2 WHEN {e} <= 50000 THEN 3
            WHEN {e} <= 100000 THEN 4 WHEN {e} > 100000 THEN 5 END AS INTEGER)"""

RECORD_IDS_SQL = (
    CONVICTION_TABLES_CTE
    + " SELECT id, source_file, line_no, jdc, parish, age, conviction_date, charge FROM rec"
)
CHARGE_PIECES_SQL = CONVICTION_TABLES_CTE + " SELECT id, sentence_id, piece, text FROM pieces"
CHARGE_SEGMENTS_SQL = (
    CONVICTION_TABLES_CTE
    + " SELECT s.id, s.rs_flag, s.sentence_id, r.jdc, r.parish, r.age, r.conviction_date, s.charge"
    " FROM segments s JOIN rec r USING (id)"
)
CHARGE_CODES_SQL = CONVICTION_TABLES_CTE + " SELECT id, rs_flag, sentence_id, state_crime_id, charge_clean FROM codes"
CHARGE_TABLE_SQL = (
    CONVICTION_TABLES_CTE
    + " SELECT id, sentence_id, rs_flag, jdc, parish, age, conviction_date, charge, state_crime_id,"
    " charge_clean_full FROM charges"
)
SENTENCE_TABLE_SQL = CONVICTION_TABLES_CTE + " SELECT * FROM sentences"
PEOPLE_TABLE_SQL = CONVICTION_TABLES_CTE + " SELECT * FROM people"
VICTIM_CHARGE_TABLE_SQL = (
    VICTIM_TABLES_CTE
    + " SELECT id, sentence_id, rs_flag, jdc, parish, age, victim_crime, charge, state_crime_id,"
    " charge_clean_full FROM charges"
)
VICTIM_SENTENCE_TABLE_SQL = VICTIM_TABLES_CTE + " SELECT * FROM sentences"
VICTIM_PEOPLE_TABLE_SQL = VICTIM_TABLES_CTE + " SELECT * FROM people"

POPULATION_EXTRACT_SQL = "WITH " + POPULATION_CTE + " SELECT * FROM population"
PARISH_POPULATION_BANDS_SQL = (
    "WITH "
    + POPULATION_CTE
    + f" SELECT geoid, parish, estimate, {_BAND.format(e='estimate')} AS pop_estimate_cat,"
    f" {_BAND_ORDER.format(e='estimate')} AS pop_estimate_order FROM population"
)

_NAMED_SENTENCES = f"""
named AS (
  SELECT s.* REPLACE ({_parish('s.parish')} AS parish,
                      replace(s.charge_clean_full, 'Attempt; ', 'Attempted ') AS charge_clean_full)
  FROM sentences s
)"""
_ENRICHED_SELECT = f"""
SELECT n.id, n.sentence_id, n.jdc, n.parish, n.age, n.conviction_date, n.charge, n.state_crime_id,
       n.charge_clean_full, p.geoid, p.estimate AS pop_estimate,
       {_BAND.format(e='p.estimate')} AS pop_estimate_cat, {_BAND_ORDER.format(e='p.estimate')} AS pop_estimate_order,
       CAST({AS_OF} - n.conviction_date AS BIGINT) AS time_inc_days,
       CAST(round_even(CAST({AS_OF} - n.conviction_date AS DOUBLE) / 365.25, 0) AS BIGINT) AS time_inc_years
FROM named n LEFT JOIN population p ON n.parish = p.parish"""

ENRICHED_SENTENCES_SQL = CONVICTION_TABLES_CTE + ", " + POPULATION_CTE + "," + _NAMED_SENTENCES + _ENRICHED_SELECT
ENRICHED_CTE = (
    CONVICTION_TABLES_CTE + ", " + POPULATION_CTE + "," + _NAMED_SENTENCES + ", enriched AS (" + _ENRICHED_SELECT + ")"
)

DELIVERY_QUALITY_SQL = f"""
SELECT source_file, any_value(delivered_at) AS delivered_at, count(*) AS rows,
       count_if(coalesce(charge, '') = '') AS blank_charge,
       count_if(coalesce(parish, '') = '') AS blank_parish,
       count_if(nullif(age, '') IS NOT NULL AND NOT coalesce(regexp_full_match(
           {_trim("replace(nullif(age, 'Invalid date'), 'years', '')")}, '[+-]?[0-9]+(\\.[0-9]+)?'), false)) AS bad_age,
       count_if(nullif(conviction_date, '') IS NOT NULL AND try_strptime(nullif(regexp_extract(conviction_date,
           '^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})', 1), ''), '%m/%d/%Y') IS NULL) AS bad_date
FROM conviction_records GROUP BY source_file"""

REPEATED_RECORDS_SQL = """
SELECT nullif(jdc, '') AS jdc, nullif(parish, '') AS parish, nullif(age, '') AS age, nullif(charge, '') AS charge,
       nullif(conviction_date, '') AS conviction_date, count(*) AS copies, count(DISTINCT source_file) AS files
FROM conviction_records GROUP BY ALL HAVING count(*) >= 2"""

CHARGE_FREQUENCY_SQL = (
    CONVICTION_TABLES_CTE
    + """
SELECT charge_description, count, row_number() OVER (ORDER BY count DESC, charge_description) AS position
FROM (SELECT replace(charge_clean_full, 'Attempt; ', 'Attempted ') AS charge_description, count(*) AS count
      FROM people GROUP BY 1)"""
)

SENTENCES_PER_PERSON_SQL = (
    CONVICTION_TABLES_CTE
    + " SELECT sentences, count(*) AS people FROM (SELECT id, count(*) AS sentences FROM sentences GROUP BY id)"
    " GROUP BY sentences"
)

CONVICTION_YEAR_COUNTS_SQL = (
    CONVICTION_TABLES_CTE
    + " SELECT CAST(year(conviction_date) AS INTEGER) AS year, count(*) AS people FROM people GROUP BY 1"
)

DISTRICT_COUNTS_SQL = (
    CONVICTION_TABLES_CTE
    + f" SELECT jdc, count(*) AS people, count(DISTINCT {_parish('parish')}) AS parishes FROM people GROUP BY jdc"
)

CHARGE_FAMILY_FLAGS_SQL = (
    CONVICTION_TABLES_CTE
    + """
SELECT id, CAST(contains(charge_clean_full, 'Burglary') AS INTEGER) AS burglary_flag,
       CAST(contains(charge_clean_full, 'Rape') AS INTEGER) AS rape_flag,
       CAST(contains(charge_clean_full, 'Robbery') AS INTEGER) AS robbery_flag,
       CAST(contains(charge_clean_full, 'Second Degree Murder') AS INTEGER) AS second_degree_murder_flag
FROM people"""
)

CHARGE_FAMILY_BY_PARISH_SQL = (
    CONVICTION_TABLES_CTE
    + f"""
SELECT {_parish('parish')} AS parish, count(*) AS people,
       count_if(contains(charge_clean_full, 'Burglary')) AS burglary,
       count_if(contains(charge_clean_full, 'Rape')) AS rape,
       count_if(contains(charge_clean_full, 'Robbery')) AS robbery,
       count_if(contains(charge_clean_full, 'Second Degree Murder')) AS second_degree_murder
FROM people GROUP BY 1"""
)

PARISH_SIZE_RANK_SQL = (
    CONVICTION_TABLES_CTE
    + """
SELECT parish, people, dense_rank() OVER (ORDER BY people DESC) AS rank
FROM (SELECT parish, count(*) AS people FROM people GROUP BY parish)"""
)

STATUTE_CATALOG_SQL = (
    CONVICTION_TABLES_CTE
    + """
SELECT state_crime_id, count(*) AS charges, count(DISTINCT id) AS people,
       count(DISTINCT charge_clean_full) AS labels,
       (SELECT charge_clean_full FROM charges c2 WHERE c2.state_crime_id IS NOT DISTINCT FROM c.state_crime_id
        GROUP BY charge_clean_full ORDER BY count(*) DESC, charge_clean_full LIMIT 1) AS top_label
FROM charges c GROUP BY state_crime_id"""
)

UNCODED_CHARGES_SQL = (
    CONVICTION_TABLES_CTE
    + " SELECT charge, count(*) AS charges, count(DISTINCT id) AS people FROM codes"
    " WHERE state_crime_id IS NULL GROUP BY charge"
)

LABEL_FILL_AUDIT_SQL = (
    CONVICTION_TABLES_CTE
    + """
SELECT id, rs_flag, state_crime_id, charge_clean, charge_clean_full,
       CASE WHEN charge_clean IS NOT NULL THEN 'own' WHEN charge_clean_full <> 'NA' THEN 'filled' ELSE 'none' END
         AS source
FROM charges"""
)

PARISH_NAME_MAP_SQL = (
    "WITH "
    + POPULATION_CTE
    + f""",
raw AS (SELECT nullif(parish, '') AS raw_parish, count(*) AS records FROM conviction_records GROUP BY 1)
SELECT r.raw_parish, n.parish, p.geoid, p.estimate AS pop_estimate, p.geoid IS NOT NULL AS matched, r.records
FROM raw r, LATERAL (SELECT {_parish('r.raw_parish')} AS parish) n LEFT JOIN population p ON p.parish = n.parish"""
)

INTAKE_HEADER_MAP_SQL = """
WITH h AS (
  SELECT file_name, unnest(l) AS raw_name, CAST(generate_subscripts(l, 1) AS INTEGER) AS position
  FROM (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS l FROM intake_lines WHERE line_no = 1)
), c AS (
  SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(
           replace(replace(raw_name, '%', 'percent'), '#', 'number'),
           '([a-z0-9])([A-Z])', '\\1_\\2', 'g'), '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS base
  FROM h
), d AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, base ORDER BY position) AS k FROM c
)
SELECT file_name, position, raw_name, CASE WHEN k = 1 THEN base ELSE base || '_' || k END AS clean_name,
       NOT starts_with(CASE WHEN k = 1 THEN base ELSE base || '_' || k END, 'time_spent') AS kept
FROM d"""


def _histogram(values: str, value: str, group: str | None = None) -> str:
    """Grouped equal-width histogram (30 bins, shared edges) over CTE ``values``."""
    g = f"{group}, " if group else ""
    grid_src = f"(SELECT DISTINCT {group} FROM {values} WHERE {value} IS NOT NULL)" if group else "(SELECT 1)"
    on = f"c.{group} IS NOT DISTINCT FROM g.{group} AND " if group else ""
    return f"""
hv AS (SELECT {g}CAST({value} AS DOUBLE) AS x FROM {values} WHERE {value} IS NOT NULL),
hb AS (SELECT lo, hi, w, w / 2 + floor((lo - w / 2) / w) * w AS o
       FROM (SELECT min(x) AS lo, max(x) AS hi,
                    CASE WHEN max(x) = min(x) THEN 0.1 ELSE (max(x) - min(x)) / 29 END AS w FROM hv) WHERE lo IS NOT NULL),
hn AS (SELECT *, CAST(greatest(floor((hi + (1 - 1e-8) * w - o) / w), 1) AS BIGINT) AS n FROM hb),
hc AS (SELECT {g}CAST(greatest(ceil((x - o) / w - 1e-8) - 1, 0) AS BIGINT) AS bin, count(*) AS cnt
       FROM hv, hn GROUP BY ALL),
hg AS (SELECT {"gs." + group + ", " if group else ""}unnest(range(0, n)) AS bin FROM {grid_src} gs, hn)
SELECT {"g." + group + ", " if group else ""}CAST(g.bin AS INTEGER) AS bin, o + g.bin * w AS bin_start,
       o + g.bin * w + w AS bin_end, coalesce(c.cnt, 0) AS count
FROM hg g CROSS JOIN hn LEFT JOIN hc c ON {on}c.bin = g.bin"""


_STANDING = """bounds AS (SELECT min(age) AS amin, max(age) AS amax, min(time_inc_years) AS ymin,
                                max(time_inc_years) AS ymax FROM enriched),
scored AS (
  SELECT e.*, (e.age >= b.amin AND e.age <= b.amax) AND (e.time_inc_years >= b.ymin AND e.time_inc_years <= b.ymax)
              AND (coalesce(contains(e.charge_clean_full, 'Robbery'), false)
                   OR coalesce(e.charge_clean_full IN ('Robbery (inclusive)'), false)) AS pred
  FROM enriched e, bounds b
)"""
_DEFAULT = """bounds AS (SELECT min(age) AS amin, max(age) AS amax, min(time_inc_years) AS ymin,
                                max(time_inc_years) AS ymax FROM enriched),
scored AS (
  SELECT e.*, (e.age >= b.amin AND e.age <= b.amax) AND (e.time_inc_years >= b.ymin AND e.time_inc_years <= b.ymax)
              AS pred
  FROM enriched e, bounds b
)"""

_SUMMARY = """
SELECT total, included, round_even(100.0 * included / nullif(total, 0), 1) AS included_pct,
       excluded, round_even(100.0 * excluded / nullif(total, 0), 1) AS excluded_pct
FROM (SELECT count(DISTINCT id) AS total, count(DISTINCT id) FILTER (WHERE pred) AS included,
             count(DISTINCT id) FILTER (WHERE NOT pred) AS excluded FROM scored)"""

_SHARES = """
SELECT status, count, percentage,
       CASE WHEN percentage IS NOT NULL THEN
         count || ' (' || regexp_replace(CAST(round_even(percentage, 1) AS VARCHAR), '\\.0$', '') || '%)' END AS label
FROM (SELECT s.status, s.count, 100.0 * s.count / nullif(t.inc + t.exc, 0) AS percentage
      FROM (SELECT count(DISTINCT id) FILTER (WHERE pred) AS inc, count(DISTINCT id) FILTER (WHERE NOT pred) AS exc
            FROM scored) t,
           LATERAL (SELECT 'Included' AS status, t.inc AS count UNION ALL SELECT 'Excluded', t.exc) s)"""

COHORT_INCLUDED_SQL = ENRICHED_CTE + ", " + _DEFAULT + " SELECT DISTINCT id FROM scored WHERE pred"
COHORT_EXCLUDED_SQL = ENRICHED_CTE + ", " + _DEFAULT + " SELECT DISTINCT id FROM scored WHERE NOT pred"
COHORT_SUMMARY_SQL = ENRICHED_CTE + ", " + _DEFAULT + _SUMMARY
STANDING_COHORT_SUMMARY_SQL = ENRICHED_CTE + ", " + _STANDING + _SUMMARY
COHORT_SHARES_SQL = ENRICHED_CTE + ", " + _DEFAULT + _SHARES
COHORT_APP_ENTRY_SQL = ENRICHED_CTE + ", " + _DEFAULT + _SHARES
COHORT_BY_PARISH_SQL = (
    ENRICHED_CTE
    + ", "
    + _DEFAULT
    + """ SELECT parish, count(DISTINCT id) AS total, count(DISTINCT id) FILTER (WHERE pred) AS included,
       count(DISTINCT id) FILTER (WHERE NOT pred) AS excluded FROM scored GROUP BY parish"""
)

COHORT_BATCH_SQL = (
    ENRICHED_CTE
    + """,
scored AS (
  SELECT r.request_id, e.id,
         (e.age >= r.age_lo AND e.age <= r.age_hi)
         AND (yrs >= r.years_lo AND yrs <= r.years_hi)
         AND (list_contains(r.charge_select, 'All')
              OR (list_contains(r.charge_select, 'Burglary (inclusive)') AND coalesce(contains(e.charge_clean_full, 'Burglary'), false))
              OR (list_contains(r.charge_select, 'Rape (inclusive)') AND coalesce(contains(e.charge_clean_full, 'Rape'), false))
              OR (list_contains(r.charge_select, 'Robbery (inclusive)') AND coalesce(contains(e.charge_clean_full, 'Robbery'), false))
              OR (list_contains(r.charge_select, 'Second Degree Murder (inclusive)')
                  AND coalesce(contains(e.charge_clean_full, 'Second Degree Murder'), false))
              OR coalesce(list_contains(r.charge_select, e.charge_clean_full), false))
         AND (list_contains(r.parish_select, 'All') OR coalesce(list_contains(r.parish_select, e.parish), false)) AS pred
  FROM enriched e CROSS JOIN cohort_requests r,
       LATERAL (SELECT CAST(round_even(CAST(r.as_of - e.conviction_date AS DOUBLE) / 365.25, 0) AS BIGINT) AS yrs) y
),
totals AS (SELECT count(DISTINCT id) AS total FROM enriched)
SELECT r.request_id, t.total,
       count(DISTINCT s.id) FILTER (WHERE s.pred) AS included,
       round_even(100.0 * count(DISTINCT s.id) FILTER (WHERE s.pred) / nullif(t.total, 0), 1) AS included_pct,
       count(DISTINCT s.id) FILTER (WHERE NOT s.pred) AS excluded,
       round_even(100.0 * count(DISTINCT s.id) FILTER (WHERE NOT s.pred) / nullif(t.total, 0), 1) AS excluded_pct
FROM cohort_requests r CROSS JOIN totals t LEFT JOIN scored s ON s.request_id = r.request_id
GROUP BY r.request_id, t.total"""
)

FILTER_BOUNDS_SQL = (
    ENRICHED_CTE
    + """ SELECT min(age) AS age_min, max(age) AS age_max, min(time_inc_years) AS years_min,
       max(time_inc_years) AS years_max FROM enriched"""
)

PARISH_CHOICES_SQL = (
    ENRICHED_CTE
    + " SELECT parish, row_number() OVER (ORDER BY first_id, first_sentence) AS position"
    " FROM (SELECT parish, min(id) AS first_id, arg_min(sentence_id, id) AS first_sentence FROM enriched GROUP BY parish)"
)

CHARGE_CHOICES_SQL = (
    ENRICHED_CTE
    + """ SELECT 1::BIGINT AS position, 0 AS section, 'All' AS choice
UNION ALL SELECT 2, 1, 'Burglary (inclusive)' UNION ALL SELECT 3, 1, 'Rape (inlcusive)'
UNION ALL SELECT 4, 1, 'Robbery (inclusive)' UNION ALL SELECT 5, 1, 'Second Degree Murder (inclusive)'
UNION ALL SELECT 5 + row_number() OVER (ORDER BY choice), 2, choice
          FROM (SELECT DISTINCT charge_clean_full AS choice FROM enriched)"""
)

PARISH_COUNTS_SQL = (
    CONVICTION_TABLES_CTE
    + ", "
    + POPULATION_CTE
    + f""",
counted AS (SELECT coalesce({_title('parish')}, 'NA') || ' Parish' AS step1, count(*) AS count FROM people GROUP BY 1),
named AS (SELECT *, replace(replace(replace(replace(step1, 'The', 'the'), 'St ', 'St. '), 'Desoto', 'De Soto'),
                            'Vermillion', 'Vermilion') AS step2 FROM counted),
joined AS (SELECT replace(n.step2, ' Parish', '') AS parish, n.count, p.geoid, p.estimate AS pop_estimate,
                  {_BAND.format(e='p.estimate')} AS pop_estimate_cat
           FROM named n LEFT JOIN population p ON p.parish = n.step2),
ranked AS (SELECT parish, row_number() OVER (ORDER BY avg(count) DESC, parish) AS position FROM joined GROUP BY parish)
SELECT j.parish, j.count, j.geoid, j.pop_estimate, j.pop_estimate_cat, r.position FROM joined j JOIN ranked r USING (parish)"""
)

AGE_HISTOGRAM_SQL = CONVICTION_TABLES_CTE + "," + _histogram("people", "age")

_TOP = f"""
sizes AS (SELECT parish, count(*) AS n FROM people GROUP BY parish),
kept AS (SELECT parish FROM (SELECT parish, dense_rank() OVER (ORDER BY n DESC) AS rk FROM sizes) WHERE rk <= 8),
top AS (SELECT {_parish('p.parish')} AS parish, p.age FROM people p JOIN kept k ON p.parish IS NOT DISTINCT FROM k.parish)"""
TOP_PARISH_AGE_HISTOGRAM_SQL = (
    CONVICTION_TABLES_CTE + ", " + POPULATION_CTE + "," + _TOP + "," + _histogram("top", "age", "parish")
)

_SERIES = f"""
series AS (
  SELECT CAST(round_even(CAST({AS_OF} - conviction_date AS DOUBLE) / 365.25, 0) AS BIGINT) AS years,
         unnest(CASE WHEN contains(charge_clean_full, 'Second Degree Murder')
                     THEN ['All Charges', 'Second Degree Murder'] ELSE ['All Charges'] END) AS count_type
  FROM people)"""
TIME_SERVED_HISTOGRAM_SQL = CONVICTION_TABLES_CTE + "," + _SERIES + "," + _histogram("series", "years", "count_type")

TIME_SERVED_COUNTS_SQL = (
    CONVICTION_TABLES_CTE
    + f""",
y AS (SELECT CAST(round_even(CAST({AS_OF} - conviction_date AS DOUBLE) / 365.25, 0) AS BIGINT) AS time_inc_years,
             coalesce(contains(charge_clean_full, 'Second Degree Murder'), false) AS sdm FROM people)
SELECT 'All Charges' AS count_type, time_inc_years, count(*) AS count FROM y GROUP BY time_inc_years
UNION ALL
SELECT 'Second Degree Murder', time_inc_years, count_if(sdm) FROM y GROUP BY time_inc_years"""
)

POPULATION_BAND_COUNTS_SQL = (
    CONVICTION_TABLES_CTE
    + ", "
    + POPULATION_CTE
    + f""",
named AS (SELECT {_parish('parish')} AS parish FROM people)
SELECT {_BAND.format(e='p.estimate')} AS pop_estimate_cat, {_BAND_ORDER.format(e='p.estimate')} AS pop_estimate_order,
       count(*) AS people, count(DISTINCT n.parish) AS parishes
FROM named n LEFT JOIN population p ON p.parish = n.parish GROUP BY 1, 2"""
)

TIME_SERVED_BY_BAND_SQL = (
    CONVICTION_TABLES_CTE
    + ", "
    + POPULATION_CTE
    + f""",
banded AS (
  SELECT {_BAND.format(e='p.estimate')} AS pop_estimate_cat,
         CAST(round_even(CAST({AS_OF} - x.conviction_date AS DOUBLE) / 365.25, 0) AS BIGINT) AS years
  FROM (SELECT {_parish('parish')} AS parish, conviction_date FROM people) x
  LEFT JOIN population p ON p.parish = x.parish),"""
    + _histogram("banded", "years", "pop_estimate_cat")
)

AGE_BY_FAMILY_HISTOGRAM_SQL = (
    CONVICTION_TABLES_CTE
    + """,
fam AS (
  SELECT age, unnest(list_filter(['All',
      CASE WHEN contains(charge_clean_full, 'Burglary') THEN 'Burglary' END,
      CASE WHEN contains(charge_clean_full, 'Rape') THEN 'Rape' END,
      CASE WHEN contains(charge_clean_full, 'Robbery') THEN 'Robbery' END,
      CASE WHEN contains(charge_clean_full, 'Second Degree Murder') THEN 'Second Degree Murder' END],
      lambda f: f IS NOT NULL)) AS family
  FROM people),"""
    + _histogram("fam", "age", "family")
)

VICTIM_SHARE_BY_PARISH_SQL = (
    VICTIM_TABLES_CTE
    + f"""
SELECT parish, people, yes, no, unknown, round_even(100.0 * yes / nullif(yes + no, 0), 1) AS yes_pct
FROM (SELECT {_parish('parish')} AS parish, count(*) AS people, count_if(coalesce(victim_crime = 1, false)) AS yes,
             count_if(coalesce(victim_crime = 0, false)) AS no, count_if(victim_crime IS NULL) AS unknown FROM people GROUP BY 1)"""
)

VICTIM_REPORT_SQL = VICTIM_TABLES_CTE + CHARGE_FREQUENCY_SQL[len(CONVICTION_TABLES_CTE) :]

_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'
INTAKE_PARSED_CTE = f"""
layouts AS (
  SELECT file_name, list(clean_name ORDER BY position) AS names FROM ({INTAKE_HEADER_MAP_SQL}) GROUP BY file_name
),
data AS (
  SELECT l.file_name, l.line_no, l.line, regexp_replace(l.line, '\\r$', '') AS t FROM intake_lines l WHERE l.line_no > 1
),
split AS (
  SELECT d.*, y.names,
         CASE WHEN regexp_full_match(d.t, '{_FIELD}(?:,{_FIELD})*')
              THEN regexp_extract_all(',' || d.t, ',({_FIELD})', 1) END AS fields
  FROM data d LEFT JOIN layouts y USING (file_name) WHERE d.t <> ''
),
parsed AS (
  SELECT file_name, line_no,
         {", ".join(
             f"(SELECT CASE WHEN starts_with(f, '\"') THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') "
             f"ELSE nullif(regexp_replace(f, '^[ \\t]+|[ \\t]+$', '', 'g'), 'NA') END "
             f"FROM (SELECT fields[nullif(list_position(names, '{c}'), 0)] AS f)) AS {c}"
             for c in ("jdc", "parish", "age", "charge", "conviction_date"))}
  FROM split WHERE names IS NOT NULL AND fields IS NOT NULL AND len(fields) = len(names)
)"""
INTAKE_CSV_SCAN_SQL = "WITH " + INTAKE_PARSED_CTE + " SELECT * FROM parsed"
INTAKE_CONVICTION_ETL_SQL = (
    "WITH "
    + INTAKE_PARSED_CTE
    + ", "
    + _etl("parsed", "file_name", "jdc, parish, age, conviction_date", _CONVICTION_DATE)
    + " SELECT * FROM people"
)

CSV_EXPORT_SQL = (
    CONVICTION_TABLES_CTE
    + """
SELECT CAST(id AS VARCHAR) AS id, jdc, parish,
       CASE WHEN age = floor(age) THEN CAST(CAST(age AS BIGINT) AS VARCHAR) ELSE CAST(age AS VARCHAR) END AS age,
       strftime(conviction_date, '%Y-%m-%d') AS conviction_date, charge, state_crime_id, charge_clean_full
FROM people"""
)

PARISH_RECORD_COUNTS_SQL = (
    "WITH "
    + POPULATION_CTE
    + f""",
named AS (SELECT {_parish("nullif(parish, '')")} AS parish FROM conviction_records)
SELECT n.parish, count(*) AS records, bool_or(p.geoid IS NOT NULL) AS matched
FROM named n LEFT JOIN population p ON p.parish = n.parish GROUP BY n.parish"""
)

# Jobs and the reference statement stating their result.
CHARGE_ASSOCIATIONS_SQL = (
    CONVICTION_TABLES_CTE
    + """,
labelled AS (SELECT DISTINCT id, charge_clean_full AS label FROM charges WHERE charge_clean_full <> 'NA'),
sizes AS (SELECT label, count(*) AS people FROM labelled GROUP BY label),
pairs AS (SELECT a.label AS label_a, b.label AS label_b, count(*) AS people
          FROM labelled a JOIN labelled b ON a.id = b.id AND a.label < b.label GROUP BY ALL)
SELECT label_a, label_b, p.people, a.people AS people_a, b.people AS people_b,
       CAST(p.people AS DOUBLE) * (SELECT count(DISTINCT id) FROM charges) / (CAST(a.people AS DOUBLE) * b.people) AS lift
FROM pairs p JOIN sizes a ON a.label = label_a JOIN sizes b ON b.label = label_b"""
)

PARISH_PROFILES_SQL = (
    CONVICTION_TABLES_CTE
    + f""",
named AS (SELECT {_parish('parish')} AS parish, age,
                 round_even(CAST({AS_OF} - conviction_date AS DOUBLE) / 365.25, 0) AS years FROM people),
labelled AS (SELECT DISTINCT id, {_parish('parish')} AS parish, charge_clean_full AS label
           FROM charges WHERE charge_clean_full <> 'NA'),
ranked AS (SELECT parish, label, count(*) AS n,
                  row_number() OVER (PARTITION BY parish ORDER BY count(*) DESC, label) AS place
           FROM labelled GROUP BY parish, label)
SELECT n.parish, count(*) AS people, median(age) AS median_age, median(years) AS median_years,
       any_value(r.label) AS top_charge, any_value(r.n) AS top_charge_people
FROM named n LEFT JOIN ranked r ON r.parish = n.parish AND r.place = 1 GROUP BY n.parish"""
)

PARISH_CONVICTION_RATES_SQL = (
    CONVICTION_TABLES_CTE
    + f""",
counts AS (SELECT {_parish('parish')} AS parish, year(conviction_date) AS year, count(*) AS people FROM people GROUP BY ALL),
areas AS (SELECT GEOID AS geoid, year, split_part(NAME, ', ', 1) AS parish, estimate FROM census_extract
          WHERE variable = 'B01003_001' AND survey = 'acs5' AND state_code = 'LA' AND geography = 'county')
SELECT geoid, a.year, a.parish, coalesce(c.people, 0) AS people, estimate AS population,
       100000.0 * coalesce(c.people, 0) / nullif(estimate, 0) AS rate
FROM areas a LEFT JOIN counts c ON c.parish = a.parish AND c.year = a.year"""
)

def _one_byte(x: str) -> str:
    """Lower case with a digit or sign for each accented letter, as DuckDB compares bytes."""
    return f"translate(lower({x}), 'àâçèéêëîïôûü', '0123456789$%')"


PARISH_SPELLING_SUGGESTIONS_SQL = (
    "WITH names AS ("
    + PARISH_NAME_MAP_SQL
    + f"""),
official AS (SELECT split_part(NAME, ', ', 1) AS name FROM census_extract
             WHERE variable = 'B01003_001' AND survey = 'acs5' AND state_code = 'LA' AND geography = 'county' AND year = 2023),
compared AS (SELECT raw_parish, records, name,
                    levenshtein({_one_byte(_trim('raw_parish'))}, {_one_byte("regexp_replace(name, ' Parish$', '')")}) AS distance
             FROM names LEFT JOIN official ON true WHERE NOT matched AND raw_parish IS NOT NULL)
SELECT raw_parish, records, name AS suggestion, distance FROM compared
QUALIFY row_number() OVER (PARTITION BY raw_parish ORDER BY distance, name) = 1"""
)

STATUTE_CODE_MAP_SQL = (
    CONVICTION_TABLES_CTE
    + f""",
counts AS (SELECT state_crime_id, count(*) AS charges,
                  nullif(upper(regexp_replace(regexp_replace(state_crime_id[3:], '{_WS}', '', 'g'), '^[:.]+|[:.]+$', '', 'g')), '') AS section
           FROM charges WHERE state_crime_id IS NOT NULL GROUP BY state_crime_id)
SELECT state_crime_id, 'RS ' || section AS standard_code, charges, count(*) OVER (PARTITION BY section) AS spellings
FROM counts"""
)

STATUTE_LABEL_VARIANTS_SQL = (
    CONVICTION_TABLES_CTE
    + """,
own AS (SELECT state_crime_id, charge_clean AS label, count(*) AS charges, count(DISTINCT id) AS people
        FROM codes WHERE charge_clean IS NOT NULL GROUP BY ALL),
given AS (SELECT state_crime_id, charge_clean_full AS label, count(*) AS n FROM charges WHERE charge_clean IS NULL GROUP BY ALL)
SELECT o.*, coalesce(f.n, 0) AS filled
FROM own o LEFT JOIN given f ON f.state_crime_id IS NOT DISTINCT FROM o.state_crime_id AND f.label = o.label"""
)

DELIVERIES_IN_FORCE_SQL = """
WITH versions AS (SELECT source_file, max(delivered_at) AS delivered_at, replace(source_file, '_resend', '') AS file
                  FROM conviction_records GROUP BY source_file),
latest AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY file ORDER BY delivered_at DESC, source_file DESC) = 1)
SELECT DISTINCT file, line_no, l.source_file, l.delivered_at, jdc, parish, age, charge, conviction_date
FROM conviction_records r JOIN latest l ON l.source_file = r.source_file"""

DELIVERY_LAG_SQL = f"""
WITH dated AS (SELECT source_file, delivered_at, {_CONVICTION_DATE.split(",\n")[-1]} FROM conviction_records),
files AS (SELECT source_file, max(delivered_at) AS delivered_at, max(conviction_date) AS newest_conviction,
                 CASE WHEN contains(source_file, '_resend')
                      THEN regexp_replace(source_file, '^(.*)_resend(.*)$', '\\1\\2', 's') END AS resend_of
          FROM dated GROUP BY source_file)
SELECT f.source_file, f.delivered_at, f.newest_conviction,
       date_diff('day', f.newest_conviction, CAST(f.delivered_at AS DATE)) AS lag_days, f.resend_of,
       date_diff('day', CAST(o.delivered_at AS DATE), CAST(f.delivered_at AS DATE)) AS resend_delay_days
FROM files f LEFT JOIN files o ON o.source_file = f.resend_of"""

COHORT_REQUEST_MEMBERS_SQL = (
    COHORT_BATCH_SQL[: COHORT_BATCH_SQL.index(",\ntotals AS")] + " SELECT DISTINCT request_id, id FROM scored WHERE pred"
)

REFERENCE_SQL = {
    "charge_associations": CHARGE_ASSOCIATIONS_SQL,
    "cohort_request_members": COHORT_REQUEST_MEMBERS_SQL,
    "deliveries_in_force": DELIVERIES_IN_FORCE_SQL,
    "delivery_lag": DELIVERY_LAG_SQL,
    "parish_conviction_rates": PARISH_CONVICTION_RATES_SQL,
    "parish_profiles": PARISH_PROFILES_SQL,
    "parish_spelling_suggestions": PARISH_SPELLING_SUGGESTIONS_SQL,
    "statute_code_map": STATUTE_CODE_MAP_SQL,
    "statute_label_variants": STATUTE_LABEL_VARIANTS_SQL,
    "record_ids": RECORD_IDS_SQL,
    "charge_pieces": CHARGE_PIECES_SQL,
    "charge_segments": CHARGE_SEGMENTS_SQL,
    "charge_codes": CHARGE_CODES_SQL,
    "charge_table": CHARGE_TABLE_SQL,
    "sentence_table": SENTENCE_TABLE_SQL,
    "people_table": PEOPLE_TABLE_SQL,
    "victim_charge_table": VICTIM_CHARGE_TABLE_SQL,
    "victim_sentence_table": VICTIM_SENTENCE_TABLE_SQL,
    "victim_people_table": VICTIM_PEOPLE_TABLE_SQL,
    "population_extract": POPULATION_EXTRACT_SQL,
    "parish_population_bands": PARISH_POPULATION_BANDS_SQL,
    "enriched_sentences": ENRICHED_SENTENCES_SQL,
    "delivery_quality": DELIVERY_QUALITY_SQL,
    "repeated_records": REPEATED_RECORDS_SQL,
    "charge_frequency": CHARGE_FREQUENCY_SQL,
    "sentences_per_person": SENTENCES_PER_PERSON_SQL,
    "conviction_year_counts": CONVICTION_YEAR_COUNTS_SQL,
    "district_counts": DISTRICT_COUNTS_SQL,
    "charge_family_flags": CHARGE_FAMILY_FLAGS_SQL,
    "charge_family_by_parish": CHARGE_FAMILY_BY_PARISH_SQL,
    "parish_size_rank": PARISH_SIZE_RANK_SQL,
    "statute_catalog": STATUTE_CATALOG_SQL,
    "uncoded_charges": UNCODED_CHARGES_SQL,
    "label_fill_audit": LABEL_FILL_AUDIT_SQL,
    "parish_name_map": PARISH_NAME_MAP_SQL,
    "intake_header_map": INTAKE_HEADER_MAP_SQL,
    "intake_csv_scan": INTAKE_CSV_SCAN_SQL,
    "intake_conviction_etl": INTAKE_CONVICTION_ETL_SQL,
    "conviction_etl": PEOPLE_TABLE_SQL,
    "csv_export": CSV_EXPORT_SQL,
    "cohort_included": COHORT_INCLUDED_SQL,
    "cohort_excluded": COHORT_EXCLUDED_SQL,
    "cohort_summary": COHORT_SUMMARY_SQL,
    "cohort_shares": COHORT_SHARES_SQL,
    "cohort_app_entry": COHORT_APP_ENTRY_SQL,
    "cohort_by_parish": COHORT_BY_PARISH_SQL,
    "cohort_batch": COHORT_BATCH_SQL,
    "filter_bounds": FILTER_BOUNDS_SQL,
    "parish_choices": PARISH_CHOICES_SQL,
    "charge_choices": CHARGE_CHOICES_SQL,
    "parish_counts": PARISH_COUNTS_SQL,
    "age_histogram": AGE_HISTOGRAM_SQL,
    "top_parish_age_histogram": TOP_PARISH_AGE_HISTOGRAM_SQL,
    "time_served_histogram": TIME_SERVED_HISTOGRAM_SQL,
    "time_served_counts": TIME_SERVED_COUNTS_SQL,
    "population_band_counts": POPULATION_BAND_COUNTS_SQL,
    "time_served_by_band": TIME_SERVED_BY_BAND_SQL,
    "age_by_family_histogram": AGE_BY_FAMILY_HISTOGRAM_SQL,
    "victim_share_by_parish": VICTIM_SHARE_BY_PARISH_SQL,
    "sentencing_report": CHARGE_FREQUENCY_SQL,
    "victim_report": VICTIM_REPORT_SQL,
}
