"""Reference SQL (DuckDB dialect) for the report-ingestion jobs with default parameters."""

_CLEAN = r"""
    regexp_replace(trim(regexp_replace(title, '[\r\n]', '', 'g'), E' \t\n\r\f\x0b'), '^"+|"+$', '', 'g')
"""

REPORT_FILE_NAMES_SQL = rf"""
WITH p AS (
    SELECT DISTINCT title,
        CAST(year(CASE WHEN regexp_matches(trim(earliest_release_date, E' \t\n\r\f\x0b'), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
             THEN try_strptime(trim(earliest_release_date, E' \t\n\r\f\x0b'), '%m/%d/%Y') END) AS INTEGER) AS year
    FROM release_snapshots
),
c AS (
    SELECT title, year, {_CLEAN} AS s FROM p WHERE year IS NOT NULL
),
f AS (
    SELECT title, year,
        CASE WHEN len(string_split(s, ',')) = 2
              AND lower(trim(string_split(s, ',')[2], E' \t\n\r\f\x0b')) IN ('o', 'a', 'os', 'as', 'um', 'uma', 'uns', 'umas', 'à')
             THEN trim(string_split(s, ',')[2], E' \t\n\r\f\x0b') || ', ' || trim(string_split(s, ',')[1], E' \t\n\r\f\x0b')
             ELSE s END AS clean_title
    FROM c
)
SELECT title, year, clean_title,
    translate(clean_title, ':, ', '___') || '_' || CAST(year AS VARCHAR) || '.xls' AS file_name
FROM f
"""

REPORT_FILE_RECONCILE_SQL = f"""
WITH e AS ({REPORT_FILE_NAMES_SQL})
SELECT title, year, clean_title, file_name,
    CASE WHEN file_name IN (SELECT file_name FROM report_rows) THEN 'descargado' ELSE 'no se descargo' END AS status
FROM e
"""

REPORT_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS n FROM ({REPORT_FILE_RECONCILE_SQL}) GROUP BY status
"""

REPORT_PENDING_WORKLIST_SQL = f"""
SELECT title, year, clean_title, file_name FROM ({REPORT_FILE_RECONCILE_SQL})
WHERE status <> 'descargado'
ORDER BY clean_title, year, title
LIMIT 2
"""

REPORT_BATCH_LOG_SQL = rf"""
WITH m AS ({REPORT_FILE_RECONCILE_SQL}),
o AS (SELECT file_name, min(read_error) AS read_error, max(file_modified) AS file_modified FROM report_rows GROUP BY file_name)
SELECT m.title, m.year, m.file_name,
    CASE WHEN o.read_error IS NOT NULL THEN 'Error: ' || regexp_extract(o.read_error, '^[^\r\n]*', 0) ELSE 'ok' END AS status,
    CAST(timezone('UTC', o.file_modified) AS DATE) AS batch_date
FROM m JOIN o ON o.file_name = m.file_name
WHERE m.status = 'descargado'
"""

_NUM = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

WEEKLY_REPORT_UNION_SQL = rf"""
WITH m AS ({REPORT_FILE_RECONCILE_SQL}),
t AS (SELECT file_name, min(title) AS title FROM m WHERE status = 'descargado' GROUP BY file_name),
bad AS (SELECT DISTINCT file_name FROM report_rows WHERE read_error IS NOT NULL),
r AS (
    SELECT file_name, row_no, arg_max(cells, file_modified) AS cells
    FROM report_rows
    WHERE sheet = 'By Week' AND row_no >= 4 AND file_name NOT IN (SELECT file_name FROM bad)
    GROUP BY file_name, row_no
)
SELECT t.title, r.file_name, r.row_no,
    r.cells[1] AS week,
    CASE WHEN regexp_matches(r.cells[2], '{_NUM}') THEN CAST(trunc(CAST(trim(r.cells[2]) AS DECIMAL(38,10))) AS BIGINT) END AS screens,
    CASE WHEN regexp_matches(r.cells[3], '{_NUM}') THEN CAST(CAST(trim(r.cells[3]) AS DECIMAL(38,10)) AS DOUBLE) END AS gross,
    CASE WHEN regexp_matches(r.cells[4], '{_NUM}') THEN CAST(trunc(CAST(trim(r.cells[4]) AS DECIMAL(38,10))) AS BIGINT) END AS admissions,
    CASE WHEN regexp_matches(r.cells[5], '{_NUM}') THEN CAST(trunc(CAST(trim(r.cells[5]) AS DECIMAL(38,10))) AS BIGINT) END AS cume_admissions,
    r.cells[6] AS notes
FROM r JOIN t ON t.file_name = r.file_name
"""

RELEASE_TITLES_BY_YEAR_SQL = r"""
SELECT DISTINCT title, d AS release_date FROM (
    SELECT title,
        CAST(CASE WHEN regexp_matches(trim(earliest_release_date, E' \t\n\r\f\x0b'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN try_strptime(trim(earliest_release_date, E' \t\n\r\f\x0b'), '%m/%d/%Y') END AS DATE) AS d
    FROM release_snapshots
) WHERE year(d) = 2025
"""

SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM release_snapshots ORDER BY snapshot_date DESC LIMIT 2),
days AS (SELECT max(snapshot_date) AS today, min(snapshot_date) AS yesterday FROM d),
ranked AS (
    SELECT s.*, row_number() OVER (PARTITION BY snapshot_date, title
        ORDER BY admissions DESC NULLS LAST, weeks DESC NULLS LAST, gross DESC NULLS LAST) AS r
    FROM release_snapshots s
),
a AS (SELECT title, weeks, gross, admissions FROM ranked, days WHERE r = 1 AND snapshot_date = days.today),
b AS (SELECT title, weeks, gross, admissions FROM ranked, days WHERE r = 1 AND snapshot_date = days.yesterday),
j AS (
    SELECT coalesce(a.title, b.title) AS title, a.title IS NOT NULL AS in_a, b.title IS NOT NULL AS in_b,
        a.weeks AS weeks_today, b.weeks AS weeks_yesterday, a.gross AS gross_today, b.gross AS gross_yesterday,
        a.admissions AS admissions_today, b.admissions AS admissions_yesterday
    FROM a FULL OUTER JOIN b ON a.title = b.title
)
SELECT title,
    CASE WHEN NOT in_b THEN 'new' WHEN NOT in_a THEN 'dropped' ELSE 'changed' END AS change,
    weeks_today, weeks_yesterday, gross_today, gross_yesterday, admissions_today, admissions_yesterday
FROM j
WHERE NOT in_a OR NOT in_b
   OR weeks_today IS DISTINCT FROM weeks_yesterday
   OR gross_today IS DISTINCT FROM gross_yesterday
   OR admissions_today IS DISTINCT FROM admissions_yesterday
"""

TITLE_ARTICLE_KEYS_SQL = r"""
SELECT row_ord, title,
    regexp_replace(replace(replace(replace(lower(title), 'the ', ''), 'a ', ''), 'an ', ''), '^ +| +$', '', 'g') AS key,
    trim(regexp_replace(regexp_replace(lower(title), '\b(the|a|an)\b', ' ', 'g'), ' +', ' ', 'g')) AS whole_word_key
FROM film_lists WHERE title IS NOT NULL
"""
