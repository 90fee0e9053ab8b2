"""Reference SQL (DuckDB dialect) for the title jobs whose result SQL can state directly.

Each constant computes the same rows as the job of the same name in
``spotlight.plans.titles``, over the input tables registered as views.
"""

_EP = """
    CASE WHEN json_valid(episode_info) THEN TRY_CAST(json_extract_string(episode_info, '$.episodeNumber') AS INTEGER) END AS episode_number,
    CASE WHEN json_valid(episode_info) THEN TRY_CAST(json_extract_string(episode_info, '$.seasonNumber') AS INTEGER) END AS season_number,
    CASE WHEN json_valid(episode_info) THEN json_extract_string(episode_info, '$.seriesTitleId') END AS series_title_id"""

TITLE_JSON_FIELDS_SQL = f"""
SELECT title_id, {_EP},
    CASE WHEN json_valid(cast_members) THEN json_extract_string(cast_members, '$[0].nameId') END AS lead_name_id,
    CASE WHEN json_valid(genres) THEN json_extract_string(genres, '$[0]') END AS first_genre,
    CASE WHEN json_valid(genres) THEN array_to_string(from_json(genres, '["VARCHAR"]'), ',') END AS genre_list,
    CASE WHEN json_valid(countries) THEN array_to_string(from_json(countries, '["VARCHAR"]'), ',') END AS country_list
FROM titles
"""

TITLE_DIMENSION_SQL = f"""
WITH t AS (
    SELECT coalesce(remapped_to, title_id) AS title_id_out, title_type, original_title, year, {_EP},
        CASE WHEN json_valid(cast_members) THEN json_extract_string(cast_members, '$[0].nameId') END AS lead_name_id
    FROM titles
    WHERE title_type IN ('movie', 'tvMovie', 'tvSpecial', 'short', 'tvShort', 'tvSeries', 'tvMiniSeries')
)
SELECT DISTINCT t.title_id_out, t.title_type, t.original_title, t.year, t.episode_number, t.season_number,
    t.series_title_id, t.lead_name_id, p.name AS lead_name
FROM t JOIN people p ON p.name_id = t.lead_name_id
"""

TITLE_MATCH_PROGRAMS_SQL = f"""
WITH dim AS ({TITLE_DIMENSION_SQL}),
hits AS (
    SELECT c.program_id, c.series_id, d.title_id_out AS title_id,
        CASE
            WHEN c.content_class = 'movie' AND d.title_type IN ('movie', 'tvMovie', 'tvSpecial') THEN 1
            WHEN c.content_class = 'movie' AND d.title_type IN ('short', 'tvShort') THEN 2
            WHEN c.content_class = 'short-form' AND d.title_type IN ('short', 'tvShort', 'tvSpecial') THEN 1
            WHEN c.content_class = 'short-form' AND d.title_type IN ('movie', 'tvMovie') THEN 2
        END AS tier
    FROM program_catalog c
    JOIN dim d ON d.original_title = c.program_title AND d.year = c.release_year AND d.lead_name = c.main_actor
    WHERE c.content_class IN ('movie', 'short-form')
)
SELECT DISTINCT program_id, series_id, title_id
FROM hits h
WHERE tier IS NOT NULL
  AND tier = (SELECT min(tier) FROM hits h2 WHERE h2.program_id = h.program_id AND h2.tier IS NOT NULL)
"""

TITLE_MATCH_SERIES_SQL = f"""
WITH dim AS ({TITLE_DIMENSION_SQL})
SELECT c.program_id, c.series_id, min(d.title_id_out) AS series_title_id
FROM program_catalog c
JOIN dim d ON d.original_title = c.series_title AND d.year = c.release_year AND d.lead_name = c.main_actor
WHERE c.content_class = 'series' AND c.season_number = 1 AND c.episode_number = 1
  AND d.title_type IN ('tvSeries', 'tvMiniSeries')
GROUP BY c.program_id, c.series_id
"""

TITLE_MAPPING_RESIDUAL_SQL = f"""
SELECT program_id, series_id, content_class, program_xref, season_xref, series_xref
FROM program_catalog
WHERE program_id NOT IN (SELECT program_id FROM ({TITLE_MATCH_PROGRAMS_SQL}))
"""

URL_TITLE_IDS_SQL = r"""
SELECT call_id, body, nullif(regexp_extract(body, '/title/(tt[0-9]{7,})(?:[/?#]|$)', 1), '') AS title_id
FROM resolver_calls
WHERE service IN ('search_a', 'search_b')
"""

TITLE_ID_FROM_HITS_SQL = r"""
WITH h AS (
    SELECT case_key, service, query_rank, hit_rank, status,
        nullif(regexp_extract(body, '/title/(tt[0-9]{7,})(?:[/?#]|$)', 1), '') AS id
    FROM resolver_calls
    WHERE service IN ('search_a', 'search_b') AND case_key IS NOT NULL
),
ok AS (
    SELECT case_key, service, id, query_rank, hit_rank,
        row_number() OVER (PARTITION BY case_key, service ORDER BY query_rank NULLS LAST, hit_rank NULLS LAST, id) AS r
    FROM h WHERE status = 200 AND id IS NOT NULL
)
SELECT k.case_key, k.service, ok.id AS title_id, ok.query_rank, ok.hit_rank
FROM (SELECT DISTINCT case_key, service FROM h) k
LEFT JOIN ok ON ok.case_key = k.case_key AND ok.service = k.service AND ok.r = 1
"""

LENIENT_YEARS_SQL = """
SELECT release_year,
    CASE WHEN NOT isnan(release_year) AND abs(release_year) < 1e15 AND release_year = floor(release_year)
         THEN CAST(CAST(release_year AS BIGINT) AS VARCHAR) END AS year_text,
    CASE WHEN NOT isnan(release_year) AND abs(release_year) < 1e15 AND release_year = floor(release_year)
         THEN CAST(release_year AS INTEGER) END AS year
FROM (SELECT DISTINCT release_year FROM platform_titles)
"""

STREAMING_ID_WORKLIST_SQL = """
SELECT DISTINCT title, season, release_year, title_type FROM platform_titles WHERE title_id IS NULL
"""

STREAMING_TITLES_ENRICHED_SQL = f"""
SELECT p.title_id, p.title, p.season, p.release_year, p.title_type, p.platform, p.data_date,
    t.original_title, t.year, t.episode_number, t.season_number, t.series_title_id, t.countries
FROM platform_titles p
LEFT JOIN (
    SELECT title_id, original_title, year, {_EP},
        CASE WHEN json_valid(countries) THEN array_to_string(from_json(countries, '["VARCHAR"]'), ',') END AS countries
    FROM titles
) t ON t.title_id = p.title_id
"""

PLATFORM_TV_SEASONS_SQL = """
SELECT DISTINCT p.title_id, p.season, p.aired_date, p.regional_release_date,
    replace(CASE WHEN json_valid(t.genres) THEN json_extract_string(t.genres, '$[0]') END, '"', '') AS first_genre
FROM platform_titles p
LEFT JOIN titles t ON t.title_id = p.title_id
WHERE p.title_type = 'Tv Show'
  AND p.platform IN ('Vistaplay', 'Cinevo', 'Nubeflix', 'Ondaplus')
  AND p.data_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
"""
