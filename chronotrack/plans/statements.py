"""DuckDB SQL stating what some jobs return, over the tables registered as views.

Used by the tests to compare the Spark jobs with an independent engine. Each
statement reads the same six tables (registered under their names) and states
the job's result directly from base columns and JSON paths.
"""

from __future__ import annotations

# Flattened staged documents: typed fields, capped artist arrays and the row hash.
FLATTENED = r"""
WITH s AS (
  SELECT raw, source_file, loaded_at,
         json_extract_string(raw, '$.id') AS track_id,
         json_extract_string(raw, '$.name') AS track_name,
         TRY_CAST(json_extract_string(raw, '$.duration_ms') AS INTEGER) AS duration_ms,
         TRY_CAST(json_extract_string(raw, '$.explicit') AS BOOLEAN) AS is_explicit,
         TRY_CAST(json_extract_string(raw, '$.popularity') AS INTEGER) AS popularity,
         json_extract_string(raw, '$.preview_url') AS preview_url,
         json_extract_string(raw, '$.album.id') AS album_id,
         json_extract_string(raw, '$.album.name') AS album_name,
         json_extract_string(raw, '$.album.release_date') AS rd,
         json_extract_string(raw, '$.album.album_type') AS album_type,
         json_extract_string(raw, '$.artists[0].id') AS primary_artist_id,
         json_extract_string(raw, '$.artists[0].name') AS primary_artist_name,
         list_filter([json_extract_string(raw, '$.artists[0].id'), json_extract_string(raw, '$.artists[1].id'),
                      json_extract_string(raw, '$.artists[2].id')], lambda x: x IS NOT NULL) AS all_artist_ids,
         list_filter([json_extract_string(raw, '$.artists[0].name'), json_extract_string(raw, '$.artists[1].name'),
                      json_extract_string(raw, '$.artists[2].name')], lambda x: x IS NOT NULL) AS all_artist_names
  FROM track_staging)
SELECT track_id, track_name, duration_ms, is_explicit, popularity, preview_url, album_id, album_name,
       CASE WHEN rd = '0000' THEN NULL
            WHEN regexp_full_match(rd, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(rd AS DATE)
            WHEN regexp_full_match(rd, '\d{4}-\d{2}') THEN TRY_CAST(rd || '-01' AS DATE)
            WHEN regexp_full_match(rd, '\d{4}') THEN TRY_CAST(rd || '-01-01' AS DATE) END AS album_release_date,
       album_type, primary_artist_id, primary_artist_name, all_artist_ids, all_artist_names,
       md5(concat_ws('||', coalesce(track_name, ''), coalesce(CAST(duration_ms AS VARCHAR), ''),
                     coalesce(CAST(is_explicit AS VARCHAR), ''), coalesce(CAST(popularity AS VARCHAR), ''),
                     coalesce(preview_url, ''), coalesce(album_id, ''), coalesce(primary_artist_id, ''))) AS row_hash,
       source_file, loaded_at, raw
FROM s WHERE track_id IS NOT NULL
"""

ROW_HASH = f"SELECT track_id, loaded_at, row_hash FROM ({FLATTENED})"

LATEST_STAGED_PER_TRACK = f"""
WITH f AS ({FLATTENED}),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY loaded_at DESC, raw DESC, source_file DESC) AS rn,
             count(*) OVER (PARTITION BY track_id) AS staged_rows FROM f)
SELECT track_id, raw, source_file, loaded_at, row_hash, staged_rows FROM r WHERE rn = 1
"""

CURRENT = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY version_number DESC, track_sk DESC) AS rn,
                      count(*) OVER (PARTITION BY track_id) AS current_rows
               FROM track_dim WHERE is_current_flag) WHERE rn = 1
"""

CLASSIFY_TRACK_CHANGES = f"""
WITH i AS ({LATEST_STAGED_PER_TRACK}), c AS ({CURRENT})
SELECT coalesce(c.track_id, i.track_id) AS track_id,
       CASE WHEN c.track_id IS NULL THEN 'new' WHEN i.track_id IS NULL THEN 'absent'
            WHEN c.row_hash = i.row_hash THEN 'unchanged'
            WHEN i.loaded_at <= c.effective_start_timestamp THEN 'stale' ELSE 'changed' END AS label,
       c.track_sk AS current_sk, c.version_number AS current_version, c.row_hash AS current_hash,
       i.row_hash AS incoming_hash, i.loaded_at AS incoming_loaded_at, c.current_rows
FROM c FULL OUTER JOIN i ON c.track_id = i.track_id
"""

MERGE_OUTCOME_COUNTS = f"""
WITH l AS ({CLASSIFY_TRACK_CHANGES}),
labels(label) AS (VALUES ('new'), ('changed'), ('unchanged'), ('absent'), ('stale'))
SELECT labels.label, count(l.track_id) AS tracks,
       CASE WHEN labels.label IN ('new', 'changed') THEN count(l.track_id) ELSE 0 END AS rows_inserted,
       CASE WHEN labels.label = 'changed' THEN coalesce(sum(l.current_rows), 0) ELSE 0 END AS rows_closed
FROM labels LEFT JOIN l ON l.label = labels.label GROUP BY labels.label
"""

BACKFILL_DIMENSION_HISTORY = f"""
WITH f AS ({FLATTENED}),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_id, loaded_at ORDER BY raw DESC) AS rn FROM f)
      WHERE rn = 1),
o AS (SELECT *, lag(row_hash) OVER (PARTITION BY track_id ORDER BY loaded_at) AS prev FROM b),
v AS (SELECT * FROM o WHERE prev IS NULL OR prev <> row_hash)
SELECT row_number() OVER (ORDER BY loaded_at, track_id) AS track_sk, track_id, track_name, duration_ms, is_explicit,
       popularity, preview_url, album_id, album_name, album_release_date, album_type, primary_artist_id,
       primary_artist_name, all_artist_ids, all_artist_names, row_hash, loaded_at AS effective_start_timestamp,
       lead(loaded_at) OVER (PARTITION BY track_id ORDER BY loaded_at) AS effective_end_timestamp,
       lead(loaded_at) OVER (PARTITION BY track_id ORDER BY loaded_at) IS NULL AS is_current_flag,
       CAST(row_number() OVER (PARTITION BY track_id ORDER BY loaded_at) AS INTEGER) AS version_number,
       NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at
FROM v
"""

CURRENT_TRACK_SNAPSHOT = f"""
SELECT track_sk, track_id, track_name, popularity, album_id, album_name, primary_artist_id, version_number,
       effective_start_timestamp, current_rows FROM ({CURRENT})
"""

EXPIRED_HISTORY = """
SELECT track_sk, track_id, version_number, row_hash, effective_start_timestamp, effective_end_timestamp,
       CAST(floor(date_diff('microsecond', effective_start_timestamp, effective_end_timestamp) / 1e6) AS BIGINT)
         AS lifetime_seconds
FROM track_dim WHERE effective_end_timestamp IS NOT NULL
"""

MOST_CHANGED_TRACKS = """
SELECT CAST(row_number() OVER (ORDER BY versions DESC, track_id) AS INTEGER) AS rank, * FROM (
  SELECT track_id, count(*) AS versions, min(effective_start_timestamp) AS first_start,
         max(effective_start_timestamp) AS last_start FROM track_dim GROUP BY track_id
  ORDER BY versions DESC, track_id LIMIT 100)
"""

DIMENSION_AS_OF = """
SELECT track_id, track_sk, version_number, track_name, popularity, album_id, row_hash, effective_start_timestamp,
       valid_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY version_number DESC, track_sk DESC) AS rn,
         count(*) OVER (PARTITION BY track_id) AS valid_rows
  FROM track_dim WHERE effective_start_timestamp <= TIMESTAMP '2023-12-01 00:00:00'
   AND (effective_end_timestamp IS NULL OR TIMESTAMP '2023-12-01 00:00:00' < effective_end_timestamp))
WHERE rn = 1
"""

STAGING_BACKLOG_BY_DAY = """
SELECT CAST(loaded_at AS DATE) AS day, count(DISTINCT source_file) AS files, count(*) AS rows,
       count(DISTINCT json_extract_string(raw, '$.id')) AS tracks,
       count(*) FILTER (WHERE json_extract_string(raw, '$.id') IS NULL) AS null_key_rows
FROM track_staging GROUP BY 1
"""

FLATTEN_STAGED_TRACKS = f"""
SELECT track_id, track_name, duration_ms, is_explicit, popularity, preview_url, album_id, album_name,
       album_release_date, album_type, primary_artist_id, primary_artist_name, all_artist_ids, all_artist_names,
       row_hash, source_file, loaded_at FROM ({FLATTENED})
"""

# Release pages: one row per listed album, with its 0-based position.
LISTED = """
WITH p AS (SELECT page_id, batch_ts,
                  from_json(json_extract(CASE WHEN ok THEN body END, '$.albums.items'), '["json"]') AS items
           FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
                 FROM release_pages) WHERE ok),
e AS (SELECT page_id, batch_ts, unnest(items) AS item, unnest(generate_series(0, len(items) - 1)) AS album_pos
      FROM p WHERE items IS NOT NULL AND len(items) > 0)
SELECT page_id, batch_ts, CAST(album_pos AS INTEGER) AS album_pos, json_extract_string(item, '$.id') AS album_id,
       json_extract_string(item, '$.name') AS album_name,
       json_extract_string(item, '$.release_date') AS release_date_text,
       json_extract_string(item, '$.album_type') AS album_type,
       TRY_CAST(json_extract_string(item, '$.total_tracks') AS INTEGER) AS total_tracks
FROM e
"""

RELEASE_ALBUM_LISTING = LISTED

FIRST_ALBUMS_PER_RUN = f"SELECT page_id, batch_ts, album_pos, album_id FROM ({LISTED}) WHERE album_pos < 5"

DUPLICATE_ALBUM_LISTINGS = f"""
SELECT page_id, album_id, count(*) AS listings, CAST(min(album_pos) AS INTEGER) AS first_pos
FROM ({LISTED}) WHERE album_id IS NOT NULL GROUP BY page_id, album_id HAVING count(*) >= 2
"""

TRACK_PAGES = """
SELECT capture_id, page_id, album_id, body,
       from_json(json_extract(CASE WHEN ok THEN body END, '$.items'), '["json"]') AS items,
       TRY_CAST(json_extract_string(CASE WHEN ok THEN body END, '$.total') AS INTEGER) AS total,
       json_extract_string(CASE WHEN ok THEN body END, '$.next') AS next
FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
      FROM album_track_pages) WHERE ok
"""

ALBUM_TRACK_ITEMS = f"""
WITH e AS (SELECT capture_id, page_id, album_id, unnest(items) AS item,
                  unnest(generate_series(0, len(items) - 1)) AS track_pos
           FROM ({TRACK_PAGES}) WHERE items IS NOT NULL AND len(items) > 0)
SELECT capture_id, page_id, album_id, CAST(track_pos AS INTEGER) AS track_pos,
       json_extract_string(item, '$.id') AS track_id, json_extract_string(item, '$.name') AS track_name,
       TRY_CAST(json_extract_string(item, '$.duration_ms') AS INTEGER) AS duration_ms,
       TRY_CAST(json_extract_string(item, '$.explicit') AS BOOLEAN) AS is_explicit,
       TRY_CAST(json_extract_string(item, '$.track_number') AS INTEGER) AS track_number,
       TRY_CAST(json_extract_string(item, '$.disc_number') AS INTEGER) AS disc_number,
       TRY_CAST(json_extract_string(item, '$.is_local') AS BOOLEAN) AS is_local,
       json_extract_string(item, '$.preview_url') AS preview_url,
       CAST(coalesce(json_array_length(item, '$.artists'), 0) AS INTEGER) AS artist_count,
       json_extract_string(item, '$.artists[0].id') AS primary_artist_id
FROM e
"""

EMPTY_ALBUM_LISTINGS = f"""
SELECT capture_id, page_id, album_id, total FROM ({TRACK_PAGES}) WHERE items IS NULL OR len(items) = 0
"""

TRUNCATED_TRACK_LISTINGS = f"""
SELECT capture_id, page_id, album_id, total, CAST(coalesce(len(items), 0) AS INTEGER) AS captured,
       CAST(coalesce(total - coalesce(len(items), 0), 0) AS INTEGER) AS missing
FROM ({TRACK_PAGES}) WHERE next IS NOT NULL OR total > coalesce(len(items), 0)
"""

ALBUM_ENRICHMENT_FIELDS = """
WITH c AS (SELECT page_id, album_id, CASE WHEN ok THEN body END AS body FROM (
             SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
             FROM album_details QUALIFY row_number() OVER (PARTITION BY page_id, album_id ORDER BY capture_id DESC) = 1)
           WHERE ok)
SELECT page_id, album_id, json_extract_string(body, '$.name') AS name,
       json_extract_string(body, '$.release_date') AS release_date_text,
       json_extract_string(body, '$.album_type') AS album_type,
       CASE WHEN json_type(body, '$.popularity') IS NULL THEN 0
            WHEN json_type(body, '$.popularity') = 'NULL' THEN NULL
            ELSE TRY_CAST(json_extract_string(body, '$.popularity') AS INTEGER) END AS popularity,
       CASE WHEN json_type(body, '$.popularity') IS NULL THEN 'absent'
            WHEN json_type(body, '$.popularity') = 'NULL' THEN 'null' ELSE 'value' END AS popularity_state
FROM c
"""

ALBUM_TRACK_VERSIONS = """
SELECT album_id, count(DISTINCT track_id) AS tracks,
       count(DISTINCT CASE WHEN is_current_flag THEN track_id END) AS current_tracks, count(*) AS versions,
       max(effective_start_timestamp) AS latest_start,
       arg_max_null(album_name, (effective_start_timestamp, track_sk)) AS album_name
FROM track_dim GROUP BY album_id
"""

DAILY_CHANGE_ACTIVITY = """
WITH ev AS (SELECT CAST(effective_start_timestamp AS DATE) AS day, track_id, 1 AS o,
                   CASE WHEN version_number = 1 THEN 1 ELSE 0 END AS n, 0 AS c FROM track_dim
            UNION ALL
            SELECT CAST(effective_end_timestamp AS DATE), track_id, 0, 0, 1 FROM track_dim
            WHERE effective_end_timestamp IS NOT NULL)
SELECT day, CAST(sum(o) AS BIGINT) AS versions_opened, CAST(sum(n) AS BIGINT) AS new_tracks,
       CAST(sum(c) AS BIGINT) AS versions_closed, count(DISTINCT track_id) AS tracks_touched
FROM ev WHERE day IS NOT NULL GROUP BY day
"""

DIMENSION_CONSTRAINT_VIOLATIONS = """
WITH r AS (
  SELECT count(*) FILTER (WHERE track_sk IS NULL) AS track_sk_null,
         count(*) FILTER (WHERE track_id IS NULL) AS track_id_null,
         count(*) FILTER (WHERE row_hash IS NULL) AS row_hash_null,
         count(*) FILTER (WHERE effective_start_timestamp IS NULL) AS start_null,
         count(*) FILTER (WHERE is_current_flag IS NULL) AS flag_null,
         count(*) FILTER (WHERE length(track_id) > 32) AS length_track_id,
         count(*) FILTER (WHERE length(track_name) > 255 OR length(album_name) > 255
                          OR length(primary_artist_name) > 255) AS length_names,
         count(*) FILTER (WHERE length(preview_url) > 1024 OR length(album_type) > 50 OR length(row_hash) > 64
                          OR length(album_id) > 32 OR length(primary_artist_id) > 32) AS length_other
  FROM track_dim),
d AS (SELECT coalesce(sum(n), 0) AS track_sk_repeated
      FROM (SELECT count(*) AS n FROM track_dim WHERE track_sk IS NOT NULL GROUP BY track_sk HAVING count(*) > 1))
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  UNPIVOT (SELECT * FROM r, d) ON track_sk_null, track_id_null, row_hash_null, start_null, flag_null,
          track_sk_repeated, length_track_id, length_names, length_other INTO NAME rule VALUE violations)
"""

TRACK_CHANGE_LOG = """
SELECT track_sk, track_id, version_number, changed_at, name_changed, duration_changed, explicit_changed,
       popularity_changed, preview_changed, album_changed, artist_changed FROM (
  SELECT track_sk, track_id, version_number, effective_start_timestamp AS changed_at,
         row_number() OVER w AS n,
         track_name IS DISTINCT FROM lag(track_name) OVER w AS name_changed,
         duration_ms IS DISTINCT FROM lag(duration_ms) OVER w AS duration_changed,
         is_explicit IS DISTINCT FROM lag(is_explicit) OVER w AS explicit_changed,
         popularity IS DISTINCT FROM lag(popularity) OVER w AS popularity_changed,
         coalesce(preview_url, '') <> coalesce(lag(preview_url) OVER w, '') AS preview_changed,
         album_id IS DISTINCT FROM lag(album_id) OVER w AS album_changed,
         primary_artist_id IS DISTINCT FROM lag(primary_artist_id) OVER w AS artist_changed
  FROM track_dim
  WINDOW w AS (PARTITION BY track_id ORDER BY effective_start_timestamp, version_number, track_sk))
WHERE n > 1
"""

VERSIONS_IN_WINDOW = """
SELECT track_sk, track_id, version_number, popularity, covered_from, covered_to,
       CAST(floor(date_diff('microsecond', covered_from, covered_to) / 1e6) AS BIGINT) AS covered_seconds
FROM (SELECT *, greatest(effective_start_timestamp, TIMESTAMP '2023-11-01 00:00:00') AS covered_from,
             CASE WHEN effective_end_timestamp IS NULL THEN TIMESTAMP '2023-12-01 00:00:00'
                  ELSE least(effective_end_timestamp, TIMESTAMP '2023-12-01 00:00:00') END AS covered_to
      FROM track_dim
      WHERE effective_start_timestamp < TIMESTAMP '2023-12-01 00:00:00'
        AND (effective_end_timestamp IS NULL OR effective_end_timestamp > TIMESTAMP '2023-11-01 00:00:00'))
"""

STAGE_STAMP = r"""
CASE WHEN regexp_matches(source_file, 'tracks_\d{8}_\d{6}\.jsonl')
     THEN TRY_STRPTIME(regexp_extract(source_file, 'tracks_(\d{8}_\d{6})\.jsonl', 1), '%Y%m%d_%H%M%S') END
"""

STAGING_LINEAGE_SUMMARY = f"""
SELECT source_file, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS rows,
       count(DISTINCT json_extract_string(raw, '$.id')) AS distinct_tracks,
       count(*) - count(DISTINCT (raw, loaded_at)) AS duplicate_rows,
       any_value({STAGE_STAMP}) AS file_stamp,
       CAST(floor(date_diff('microsecond', any_value({STAGE_STAMP}), min(loaded_at)) / 1e6) AS BIGINT)
         AS load_delay_seconds
FROM track_staging GROUP BY source_file
"""

NULL_KEY_ROWS = """
SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS null_key_rows,
       count(*) FILTER (WHERE json_extract_string(raw, '$.is_local') = 'true') AS local_rows
FROM track_staging WHERE json_extract_string(raw, '$.id') IS NULL GROUP BY source_file
"""

STAGING_DUPLICATE_ROWS = """
SELECT json_extract_string(raw, '$.id') AS track_id, source_file, loaded_at, count(*) AS copies
FROM track_staging GROUP BY raw, source_file, loaded_at HAVING count(*) > 1
"""

FILE_STAMP_TIMES = r"""
SELECT file_path, stamp, CASE WHEN stamp IS NOT NULL THEN TRY_STRPTIME(stamp, '%Y%m%d_%H%M%S') END AS batch_ts,
       lines
FROM (SELECT file_path, nullif(regexp_extract(file_path, 'tracks_(\d{8}_\d{6})\.jsonl', 1), '') AS stamp,
             count(*) AS lines FROM landed_lines GROUP BY file_path)
"""

STALE_STAGED_ROWS = f"""
WITH l AS ({CLASSIFY_TRACK_CHANGES}), c AS ({CURRENT})
SELECT l.track_id, incoming_loaded_at, incoming_hash, c.effective_start_timestamp AS current_start, current_hash,
       CAST(floor(date_diff('microsecond', incoming_loaded_at, c.effective_start_timestamp) / 1e6) AS BIGINT)
         AS lag_seconds
FROM l JOIN c ON c.track_id = l.track_id WHERE label = 'stale'
"""

EXPIRE_CHANGED_VERSIONS = f"""
WITH l AS ({CLASSIFY_TRACK_CHANGES})
SELECT d.track_sk, d.track_id, d.row_hash, d.effective_start_timestamp,
       l.incoming_loaded_at AS effective_end_timestamp, false AS is_current_flag, d.version_number, d.updated_at
FROM track_dim d JOIN l ON l.track_id = d.track_id WHERE l.label = 'changed' AND d.is_current_flag
"""

NEW_VERSION_SELECT = """
SELECT i.track_id, f.track_name, f.duration_ms, f.is_explicit, f.popularity, f.preview_url, f.album_id,
       f.album_name, f.album_release_date, f.album_type, f.primary_artist_id, f.primary_artist_name,
       f.all_artist_ids, f.all_artist_names, f.row_hash, f.loaded_at AS effective_start_timestamp,
       NULL::TIMESTAMP AS effective_end_timestamp, true AS is_current_flag,
"""

INSERT_NEW_TRACKS = f"""
WITH l AS ({CLASSIFY_TRACK_CHANGES}), i AS ({LATEST_STAGED_PER_TRACK}), f AS ({FLATTENED})
{NEW_VERSION_SELECT} 1 AS version_number
FROM l JOIN i ON i.track_id = l.track_id JOIN f ON f.track_id = i.track_id AND f.raw = i.raw
  AND f.loaded_at = i.loaded_at AND f.source_file = i.source_file
WHERE l.label = 'new'
QUALIFY row_number() OVER (PARTITION BY i.track_id) = 1
"""

OPEN_NEXT_VERSIONS = f"""
WITH l AS ({CLASSIFY_TRACK_CHANGES}), i AS ({LATEST_STAGED_PER_TRACK}), f AS ({FLATTENED})
{NEW_VERSION_SELECT} CAST(l.current_version + 1 AS INTEGER) AS version_number
FROM l JOIN i ON i.track_id = l.track_id JOIN f ON f.track_id = i.track_id AND f.raw = i.raw
  AND f.loaded_at = i.loaded_at AND f.source_file = i.source_file
WHERE l.label = 'changed'
QUALIFY row_number() OVER (PARTITION BY i.track_id) = 1
"""

ARTIST_CURRENT_TRACKS = f"""
WITH c AS ({CURRENT}), e AS (SELECT track_id, primary_artist_id, unnest(list_distinct(all_artist_ids)) AS artist_id
                              FROM c)
SELECT artist_id, count(*) AS current_tracks, count(*) FILTER (WHERE primary_artist_id = artist_id) AS primary_tracks
FROM e WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

ALBUM_POPULARITY_REVERSIONS = """
WITH v AS (
  SELECT track_id, album_id, row_number() OVER w > 1 AS later,
         popularity IS DISTINCT FROM lag(popularity) OVER w
         AND track_name IS NOT DISTINCT FROM lag(track_name) OVER w
         AND duration_ms IS NOT DISTINCT FROM lag(duration_ms) OVER w
         AND is_explicit IS NOT DISTINCT FROM lag(is_explicit) OVER w
         AND preview_url IS NOT DISTINCT FROM lag(preview_url) OVER w
         AND album_id IS NOT DISTINCT FROM lag(album_id) OVER w
         AND primary_artist_id IS NOT DISTINCT FROM lag(primary_artist_id) OVER w AS pop_only
  FROM track_dim WINDOW w AS (PARTITION BY track_id ORDER BY effective_start_timestamp, version_number, track_sk))
SELECT album_id, count(*) FILTER (WHERE pop_only) AS popularity_only_versions,
       count(DISTINCT CASE WHEN pop_only THEN track_id END) AS tracks, count(*) AS all_later_versions
FROM v WHERE later GROUP BY album_id HAVING count(*) FILTER (WHERE pop_only) > 0
"""

DIM_COLUMN_LIST = """track_sk, track_id, track_name, duration_ms, is_explicit, popularity, preview_url, album_id,
       album_name, album_release_date, album_type, primary_artist_id, primary_artist_name, all_artist_ids,
       all_artist_names, row_hash, effective_start_timestamp, effective_end_timestamp, is_current_flag,
       version_number"""

SCD2_MERGE_STAGING = f"""
WITH l AS ({CLASSIFY_TRACK_CHANGES}), i AS ({LATEST_STAGED_PER_TRACK}), f AS ({FLATTENED}),
m AS (SELECT coalesce(max(track_sk), 0) AS m FROM track_dim),
ins AS (
  {NEW_VERSION_SELECT} CAST(CASE WHEN l.label = 'new' THEN 1 ELSE l.current_version + 1 END AS INTEGER)
    AS version_number
  FROM l JOIN i ON i.track_id = l.track_id JOIN f ON f.track_id = i.track_id AND f.raw = i.raw
    AND f.loaded_at = i.loaded_at AND f.source_file = i.source_file
  WHERE l.label IN ('new', 'changed')
  QUALIFY row_number() OVER (PARTITION BY i.track_id) = 1)
SELECT {DIM_COLUMN_LIST} FROM (
  SELECT d.* REPLACE (
           CASE WHEN l.label = 'changed' AND d.is_current_flag THEN l.incoming_loaded_at
                ELSE d.effective_end_timestamp END AS effective_end_timestamp,
           CASE WHEN l.label = 'changed' AND d.is_current_flag THEN false ELSE d.is_current_flag END
             AS is_current_flag)
  FROM track_dim d LEFT JOIN l ON l.track_id = d.track_id
  UNION ALL
  SELECT (SELECT m FROM m) + row_number() OVER (ORDER BY effective_start_timestamp, track_id) AS track_sk,
         ins.*, NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at
  FROM ins)
"""

# Staging applied one load batch at a time in load order, stated as one seeded pass.
SEQUENTIAL_BATCH_MERGE = f"""
WITH f AS ({FLATTENED}),
b AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY track_id, loaded_at
                                                  ORDER BY raw DESC, source_file DESC) = 1),
c AS ({CURRENT}),
live AS (SELECT b.*, c.version_number AS cv, c.row_hash AS ch, c.current_rows
         FROM b LEFT JOIN c ON c.track_id = b.track_id
         WHERE c.track_id IS NULL OR b.loaded_at > c.effective_start_timestamp),
o AS (SELECT *, coalesce(lag(row_hash) OVER (PARTITION BY track_id ORDER BY loaded_at), ch) AS prev FROM live),
v AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY loaded_at) AS k,
             lead(loaded_at) OVER (PARTITION BY track_id ORDER BY loaded_at) AS nxt
      FROM o WHERE prev IS NULL OR prev <> row_hash),
closes AS (SELECT track_id, loaded_at AS close_at FROM v WHERE k = 1 AND current_rows IS NOT NULL),
m AS (SELECT coalesce(max(track_sk), 0) AS m FROM track_dim)
SELECT {DIM_COLUMN_LIST} FROM (
  SELECT d.* REPLACE (
           CASE WHEN x.close_at IS NOT NULL AND d.is_current_flag THEN x.close_at
                ELSE d.effective_end_timestamp END AS effective_end_timestamp,
           CASE WHEN x.close_at IS NOT NULL AND d.is_current_flag THEN false ELSE d.is_current_flag END
             AS is_current_flag)
  FROM track_dim d LEFT JOIN closes x ON x.track_id = d.track_id
  UNION ALL
  SELECT (SELECT m FROM m) + row_number() OVER (ORDER BY loaded_at, track_id) AS track_sk, track_id, track_name,
         duration_ms, is_explicit, popularity, preview_url, album_id, album_name, album_release_date, album_type,
         primary_artist_id, primary_artist_name, all_artist_ids, all_artist_names, row_hash,
         loaded_at AS effective_start_timestamp, nxt AS effective_end_timestamp, nxt IS NULL AS is_current_flag,
         CAST(CASE WHEN current_rows IS NULL THEN k ELSE cv + k END AS INTEGER) AS version_number, NULL::TIMESTAMP, NULL::TIMESTAMP
  FROM v)
"""

# Versions told from dimension rows and staged documents together, each at its run's time.
APPLY_LATE_BATCHES = f"""
WITH f AS (SELECT *, coalesce({STAGE_STAMP}, loaded_at) AS seen_at FROM ({FLATTENED})),
d AS (SELECT * FROM track_dim WHERE track_id IN (SELECT track_id FROM f)),
seen AS (
  SELECT * EXCLUDE (raw, source_file, loaded_at), 1 AS staged, raw, 0 AS vn, 0 AS sk FROM f
  UNION ALL BY NAME
  SELECT * EXCLUDE (track_sk, version_number, effective_start_timestamp, effective_end_timestamp, is_current_flag,
                    created_at, updated_at),
         effective_start_timestamp AS seen_at, 0 AS staged, '' AS raw, version_number AS vn, track_sk AS sk FROM d),
one AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY track_id, seen_at
                                                      ORDER BY staged DESC, raw DESC, vn DESC, sk DESC) = 1),
o AS (SELECT *, lag(row_hash) OVER (PARTITION BY track_id ORDER BY seen_at) AS prev FROM one),
v AS (SELECT *, lead(seen_at) OVER (PARTITION BY track_id ORDER BY seen_at) AS nxt,
             row_number() OVER (PARTITION BY track_id ORDER BY seen_at) AS k
      FROM o WHERE prev IS NULL OR prev <> row_hash),
kept AS (SELECT v.track_id, v.k, min(d.track_sk) AS old_sk
         FROM v JOIN d ON d.track_id = v.track_id AND d.row_hash = v.row_hash AND d.effective_start_timestamp >= v.seen_at
              AND (v.nxt IS NULL OR d.effective_start_timestamp < v.nxt)
         GROUP BY ALL),
n AS (SELECT v.*, kept.old_sk, row_number() OVER (PARTITION BY old_sk IS NULL ORDER BY v.seen_at, v.track_id) AS place
      FROM v LEFT JOIN kept USING (track_id, k))
SELECT {DIM_COLUMN_LIST} FROM track_dim WHERE track_id NOT IN (SELECT track_id FROM f)
UNION ALL
SELECT coalesce(old_sk, (SELECT coalesce(max(track_sk), 0) FROM track_dim) + place), track_id, track_name, duration_ms,
       is_explicit, popularity, preview_url, album_id, album_name, album_release_date, album_type, primary_artist_id,
       primary_artist_name, all_artist_ids, all_artist_names, row_hash, seen_at, nxt, nxt IS NULL, CAST(k AS INTEGER)
FROM n
"""

# Merges in load order, each bucket's current rows counted again after every merge.
BUCKET_REWRITE_COST = f"""
WITH dim AS (SELECT *, CAST('0x' || substr(md5(track_id), 1, 8) AS BIGINT) AS h FROM ({SEQUENTIAL_BATCH_MERGE})),
was AS (SELECT track_sk, is_current_flag AS was_current FROM track_dim),
r AS (SELECT dim.*, was.track_sk IS NULL AS added,
             (was.track_sk IS NULL OR was.was_current) AND NOT is_current_flag AS closed
      FROM dim LEFT JOIN was USING (track_sk)),
g AS (SELECT loaded_at, b FROM (SELECT DISTINCT loaded_at FROM track_staging), (VALUES (16), (64), (256), (1024)) s(b)),
moves AS (SELECT effective_start_timestamp AS seen_at, h, 1 AS ins, 0 AS cl FROM r WHERE added
          UNION ALL SELECT effective_end_timestamp, h, 0, 1 FROM r WHERE closed),
touched AS (SELECT g.loaded_at, g.b, m.h % g.b AS bucket, sum(ins) AS ins, sum(cl) AS cl
            FROM g JOIN moves m ON m.seen_at = g.loaded_at GROUP BY ALL),
live AS (SELECT h, CASE WHEN added THEN effective_start_timestamp ELSE TIMESTAMP '0001-01-01' END AS since,
                CASE WHEN closed THEN effective_end_timestamp ELSE TIMESTAMP '9999-01-01' END AS until
         FROM r WHERE is_current_flag OR closed),
sized AS (SELECT t.loaded_at, t.b, t.bucket, any_value(t.ins) AS ins, any_value(t.cl) AS cl, count(*) AS rows
          FROM touched t JOIN live l ON l.h % t.b = t.bucket AND l.since <= t.loaded_at AND l.until > t.loaded_at
          GROUP BY t.loaded_at, t.b, t.bucket)
SELECT g.loaded_at, CAST(g.b AS INTEGER) AS bucket_count, count(s.bucket) AS buckets_rewritten,
       CAST(coalesce(sum(s.rows), 0) AS BIGINT) AS rows_rewritten, CAST(coalesce(sum(s.ins), 0) AS BIGINT) AS rows_inserted,
       CAST(coalesce(sum(s.cl), 0) AS BIGINT) AS rows_closed
FROM g LEFT JOIN sized s ON s.loaded_at = g.loaded_at AND s.b = g.b GROUP BY g.loaded_at, g.b
"""

DIMENSION_INVARIANT_VIOLATIONS = """
WITH r AS (
  SELECT track_id, version_number, is_current_flag AS flag,
         effective_end_timestamp IS NOT NULL AND effective_end_timestamp <> lead(effective_start_timestamp) OVER w
           AS end_mismatch,
         effective_end_timestamp IS NOT NULL AND effective_end_timestamp <= effective_start_timestamp AS bad_interval,
         (is_current_flag AND effective_end_timestamp IS NOT NULL)
           OR (NOT is_current_flag AND effective_end_timestamp IS NULL) AS flag_mismatch,
         row_hash = lag(row_hash) OVER w AS same_hash
  FROM track_dim WINDOW w AS (PARTITION BY track_id ORDER BY effective_start_timestamp, version_number, track_sk)),
t AS (
  SELECT track_id, count(*) AS versions, count(*) FILTER (WHERE flag) AS cur,
         NOT (count(*) FILTER (WHERE version_number IS NULL) = 0 AND count(DISTINCT version_number) = count(*)
              AND min(version_number) = 1 AND max(version_number) = count(*)) AS version_gap,
         coalesce(bool_or(end_mismatch), false) AS end_mismatch, coalesce(bool_or(bad_interval), false) AS bad_interval,
         coalesce(bool_or(flag_mismatch), false) AS flag_mismatch,
         coalesce(bool_or(same_hash), false) AS same_hash_adjacent
  FROM r GROUP BY track_id)
SELECT track_id, versions, cur > 1 AS multiple_current, cur = 0 AS no_current, coalesce(version_gap, true) AS version_gap,
       end_mismatch, bad_interval, flag_mismatch, same_hash_adjacent
FROM t WHERE cur <> 1 OR coalesce(version_gap, true) OR end_mismatch OR bad_interval OR flag_mismatch
   OR same_hash_adjacent
"""

REPAIR_DUPLICATE_CURRENT_ROWS = """
WITH s AS (SELECT track_id, arg_max(track_sk, (version_number, track_sk)) AS s_sk,
                  arg_max(version_number, (version_number, track_sk)) AS s_v,
                  arg_max(row_hash, (version_number, track_sk)) AS s_h,
                  arg_max(effective_start_timestamp, (version_number, track_sk)) AS s_start
           FROM track_dim WHERE is_current_flag GROUP BY track_id)
SELECT d.track_sk, d.track_id, d.row_hash, d.version_number, d.effective_start_timestamp,
       CASE WHEN d.is_current_flag AND d.track_sk <> s.s_sk THEN s.s_start ELSE d.effective_end_timestamp END
         AS effective_end_timestamp,
       CASE WHEN d.is_current_flag AND d.track_sk <> s.s_sk THEN false ELSE d.is_current_flag END AS is_current_flag
FROM track_dim d LEFT JOIN s ON s.track_id = d.track_id
WHERE NOT (d.is_current_flag AND d.track_sk <> s.s_sk AND d.row_hash IS NOT DISTINCT FROM s.s_h
           AND d.version_number IS NOT DISTINCT FROM s.s_v)
"""

UNHASHED_ATTRIBUTE_DRIFT = f"""
WITH l AS ({CLASSIFY_TRACK_CHANGES}), i AS ({LATEST_STAGED_PER_TRACK}), f AS ({FLATTENED}),
x AS (SELECT l.track_id, l.current_sk,
             f.album_name IS DISTINCT FROM d.album_name AS album_name,
             f.album_release_date IS DISTINCT FROM d.album_release_date AS album_release_date,
             f.album_type IS DISTINCT FROM d.album_type AS album_type,
             f.primary_artist_name IS DISTINCT FROM d.primary_artist_name AS primary_artist_name,
             f.all_artist_ids IS DISTINCT FROM d.all_artist_ids AS all_artist_ids,
             f.all_artist_names IS DISTINCT FROM d.all_artist_names AS all_artist_names
      FROM l JOIN i ON i.track_id = l.track_id
      JOIN f ON f.track_id = i.track_id AND f.raw = i.raw AND f.loaded_at = i.loaded_at
        AND f.source_file = i.source_file
      JOIN track_dim d ON d.track_sk = l.current_sk
      WHERE l.label = 'unchanged'
      QUALIFY row_number() OVER (PARTITION BY l.track_id) = 1)
SELECT * FROM x WHERE album_name OR album_release_date OR album_type OR primary_artist_name OR all_artist_ids
   OR all_artist_names
"""

SAME_TIME_CONFLICTS = f"""
WITH f AS ({FLATTENED}),
t AS (SELECT * FROM f QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY track_id))
SELECT track_id, loaded_at, count(DISTINCT raw) AS documents, count(DISTINCT row_hash) AS hashes,
       arg_max(row_hash, raw) AS chosen_hash
FROM t GROUP BY track_id, loaded_at HAVING count(DISTINCT row_hash) >= 2
"""

RELEASE_DATE_FORMS = r"""
WITH p AS (SELECT DISTINCT json_extract_string(raw, '$.album.id') AS album_id,
                  json_extract_string(raw, '$.album.release_date') AS t
           FROM track_staging WHERE json_extract_string(raw, '$.album.id') IS NOT NULL),
f AS (SELECT album_id,
             CASE WHEN t IS NULL THEN 'null' WHEN t = '0000' THEN 'zero'
                  WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN 'day'
                  WHEN regexp_full_match(t, '\d{4}-\d{2}') THEN 'month'
                  WHEN regexp_full_match(t, '\d{4}') THEN 'year' ELSE 'other' END AS form,
             CASE WHEN t = '0000' OR substr(t, 1, 4) = '0000' THEN NULL
                  WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(t AS DATE)
                  WHEN regexp_full_match(t, '\d{4}-\d{2}') THEN TRY_CAST(t || '-01' AS DATE)
                  WHEN regexp_full_match(t, '\d{4}') THEN TRY_CAST(t || '-01-01' AS DATE) END AS d
      FROM p)
SELECT form, count(DISTINCT album_id) AS albums, min(d) AS example_date FROM f GROUP BY form
"""

STAGED_LENGTH_VIOLATIONS = f"""
WITH f AS ({FLATTENED}),
u AS (UNPIVOT (SELECT track_id, track_id AS c_track_id, track_name, album_name, primary_artist_name, preview_url,
                      album_type, album_id, primary_artist_id FROM f)
      ON c_track_id, track_name, album_name, primary_artist_name, preview_url, album_type, album_id,
         primary_artist_id INTO NAME column_name VALUE v),
n AS (SELECT track_id, CASE WHEN column_name = 'c_track_id' THEN 'track_id' ELSE column_name END AS column_name,
             length(v) AS len FROM u)
SELECT track_id, column_name, CAST(max(len) AS INTEGER) AS max_length, count(*) AS rows FROM n
WHERE len > CASE column_name WHEN 'track_id' THEN 32 WHEN 'album_id' THEN 32 WHEN 'primary_artist_id' THEN 32
                             WHEN 'album_type' THEN 50 WHEN 'preview_url' THEN 1024 ELSE 255 END
GROUP BY track_id, column_name
"""

LATE_LOADED_FILES = f"""
WITH f AS (SELECT source_file, max(loaded_at) AS loaded_at, any_value({STAGE_STAMP}) AS file_stamp
           FROM track_staging GROUP BY source_file),
s AS (SELECT * FROM f WHERE file_stamp IS NOT NULL),
o AS (SELECT a.source_file, count(b.source_file) AS overtaken_by
      FROM s a LEFT JOIN s b ON b.file_stamp > a.file_stamp AND b.loaded_at < a.loaded_at GROUP BY a.source_file)
SELECT s.source_file, file_stamp, loaded_at,
       CAST(floor(date_diff('microsecond', file_stamp, loaded_at) / 3600e6) AS BIGINT) AS delay_hours,
       overtaken_by
FROM s JOIN o ON o.source_file = s.source_file
WHERE date_diff('microsecond', file_stamp, loaded_at) > 24 * 3600e6 OR overtaken_by > 0
"""

# Captured responses chosen per (run, album): the greatest capture id, and whether it is one JSON object.
CHOSEN_CAPTURES = """
SELECT page_id, album_id, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
FROM {table} QUALIFY row_number() OVER (PARTITION BY page_id, album_id ORDER BY capture_id DESC) = 1
"""

ALBUM_LOOKUP_FAILURES = f"""
WITH fetched AS (SELECT DISTINCT page_id, album_id FROM ({FIRST_ALBUMS_PER_RUN})),
d AS ({CHOSEN_CAPTURES.format(table="album_details")}),
t AS ({CHOSEN_CAPTURES.format(table="album_track_pages")}),
r AS (SELECT f.page_id, f.album_id,
             CASE WHEN d.page_id IS NULL THEN 'missing_detail' WHEN t.page_id IS NULL THEN 'missing_tracks'
                  WHEN NOT d.ok OR NOT t.ok THEN 'bad_body' END AS reason
      FROM fetched f LEFT JOIN d ON d.page_id = f.page_id AND d.album_id = f.album_id
      LEFT JOIN t ON t.page_id = f.page_id AND t.album_id = f.album_id)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ENRICH_RUN_TRACKS = f"""
WITH listed AS ({FIRST_ALBUMS_PER_RUN}),
failed AS (SELECT DISTINCT page_id FROM ({ALBUM_LOOKUP_FAILURES})),
d AS ({CHOSEN_CAPTURES.format(table="album_details")}),
t AS ({CHOSEN_CAPTURES.format(table="album_track_pages")}),
j AS (SELECT l.page_id, l.album_pos, CASE WHEN d.ok THEN d.body END AS detail,
             CASE WHEN t.ok THEN from_json(json_extract(t.body, '$.items'), '["json"]') END AS items
      FROM listed l JOIN d ON d.page_id = l.page_id AND d.album_id = l.album_id
      JOIN t ON t.page_id = l.page_id AND t.album_id = l.album_id
      WHERE l.page_id NOT IN (SELECT page_id FROM failed)),
e AS (SELECT page_id, album_pos, detail, unnest(items) AS item, unnest(generate_series(0, len(items) - 1)) AS track_pos
      FROM j WHERE items IS NOT NULL AND len(items) > 0)
SELECT page_id, album_pos, CAST(track_pos AS INTEGER) AS track_pos, json_extract_string(item, '$.id') AS track_id,
       json_extract_string(item, '$.name') AS track_name,
       TRY_CAST(json_extract_string(item, '$.duration_ms') AS INTEGER) AS duration_ms,
       TRY_CAST(json_extract_string(item, '$.explicit') AS BOOLEAN) AS is_explicit,
       json_extract_string(item, '$.preview_url') AS preview_url,
       json_extract_string(detail, '$.id') AS album_id, json_extract_string(detail, '$.name') AS album_name,
       json_extract_string(detail, '$.release_date') AS album_release_date_text,
       json_extract_string(detail, '$.album_type') AS album_type,
       CASE WHEN json_type(detail, '$.popularity') IS NULL THEN 0
            WHEN json_type(detail, '$.popularity') = 'NULL' THEN NULL
            ELSE TRY_CAST(json_extract_string(detail, '$.popularity') AS INTEGER) END AS popularity
FROM e
"""

RUN_REPORT = f"""
WITH failed AS (SELECT DISTINCT page_id FROM ({ALBUM_LOOKUP_FAILURES})),
tracks AS (SELECT page_id, count(*) AS n FROM ({ENRICH_RUN_TRACKS}) GROUP BY page_id),
p AS (SELECT page_id, batch_ts,
             CAST(least(coalesce(CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                                      THEN json_array_length(body, '$.albums.items') END, 0), 5) AS INTEGER)
               AS albums_found,
             coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.albums.items') = 'ARRAY', false)
               AS lists_albums
      FROM release_pages)
SELECT p.page_id, p.batch_ts, albums_found,
       CASE WHEN f.page_id IS NOT NULL THEN 0 ELSE coalesce(t.n, 0) END AS tracks_fetched,
       CASE WHEN f.page_id IS NOT NULL OR NOT lists_albums THEN 'failed' WHEN coalesce(t.n, 0) = 0 THEN 'empty' ELSE 'landed' END
         AS status
FROM p LEFT JOIN failed f ON f.page_id = p.page_id LEFT JOIN tracks t ON t.page_id = p.page_id
"""

POPULARITY_HISTORY = f"""
WITH v AS ({BACKFILL_DIMENSION_HISTORY})
SELECT track_id, version_number, popularity, effective_start_timestamp AS valid_from,
       effective_end_timestamp AS valid_to, is_current_flag AS is_current,
       lag(popularity) OVER (PARTITION BY track_id ORDER BY version_number) AS previous_popularity,
       arg_max_null(popularity, version_number) OVER (PARTITION BY track_id) AS current_popularity
FROM v
"""

ASSIGN_SURROGATE_KEYS = f"""
SELECT track_id, version_number, effective_start_timestamp, track_sk FROM ({SCD2_MERGE_STAGING})
WHERE track_sk > (SELECT coalesce(max(track_sk), 0) FROM track_dim)
"""

DIMENSION_VS_BACKFILL_DIFF = f"""
WITH b AS ({CURRENT}),
a AS (SELECT * FROM ({SCD2_MERGE_STAGING}) WHERE is_current_flag
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY version_number DESC, track_sk DESC) = 1)
SELECT coalesce(b.track_id, a.track_id) AS track_id, b.row_hash AS hash_before, a.row_hash AS hash_after,
       b.version_number AS version_before, a.version_number AS version_after
FROM b FULL OUTER JOIN a ON a.track_id = b.track_id
WHERE b.row_hash IS DISTINCT FROM a.row_hash OR b.version_number IS DISTINCT FROM a.version_number
"""

OUT_OF_ORDER_LANDING = f"""
SELECT file_path, batch_ts, (SELECT max(loaded_at) FROM track_staging) AS staged_max, lines
FROM ({FILE_STAMP_TIMES})
WHERE batch_ts IS NULL OR batch_ts <= (SELECT max(loaded_at) FROM track_staging)
"""

STREAM_DAILY_LOAD_COUNTS = f"""
WITH f AS ({FLATTENED}),
r AS (SELECT CAST(loaded_at AS DATE) AS day, count(*) AS rows FROM track_staging GROUP BY 1),
k AS (SELECT CAST(loaded_at AS DATE) AS day, count(DISTINCT track_id) AS tracks,
             count(DISTINCT (track_id, row_hash)) AS distinct_hashes FROM f GROUP BY 1)
SELECT r.day, r.rows, coalesce(k.tracks, 0) AS tracks, coalesce(k.distinct_hashes, 0) AS distinct_hashes
FROM r LEFT JOIN k ON k.day = r.day
"""

LAND_RUN_FILES = f"""
SELECT 'raw/tracks/tracks_' || strftime(p.batch_ts, '%Y%m%d_%H%M%S') || '.jsonl' AS file_path, t.page_id,
       count(*) AS lines
FROM ({ENRICH_RUN_TRACKS}) t JOIN release_pages p ON p.page_id = t.page_id
GROUP BY t.page_id, p.batch_ts
"""

QUERIES: dict[str, str] = {
    "row_hash": ROW_HASH,
    "latest_staged_per_track": LATEST_STAGED_PER_TRACK,
    "classify_track_changes": CLASSIFY_TRACK_CHANGES,
    "merge_outcome_counts": MERGE_OUTCOME_COUNTS,
    "backfill_dimension_history": BACKFILL_DIMENSION_HISTORY,
    "current_track_snapshot": CURRENT_TRACK_SNAPSHOT,
    "expired_history": EXPIRED_HISTORY,
    "most_changed_tracks": MOST_CHANGED_TRACKS,
    "dimension_as_of": DIMENSION_AS_OF,
    "staging_backlog_by_day": STAGING_BACKLOG_BY_DAY,
    "flatten_staged_tracks": FLATTEN_STAGED_TRACKS,
    "release_album_listing": RELEASE_ALBUM_LISTING,
    "first_albums_per_run": FIRST_ALBUMS_PER_RUN,
    "duplicate_album_listings": DUPLICATE_ALBUM_LISTINGS,
    "album_track_items": ALBUM_TRACK_ITEMS,
    "empty_album_listings": EMPTY_ALBUM_LISTINGS,
    "truncated_track_listings": TRUNCATED_TRACK_LISTINGS,
    "album_enrichment_fields": ALBUM_ENRICHMENT_FIELDS,
    "album_track_versions": ALBUM_TRACK_VERSIONS,
    "daily_change_activity": DAILY_CHANGE_ACTIVITY,
    "dimension_constraint_violations": DIMENSION_CONSTRAINT_VIOLATIONS,
    "track_change_log": TRACK_CHANGE_LOG,
    "versions_in_window": VERSIONS_IN_WINDOW,
    "staging_lineage_summary": STAGING_LINEAGE_SUMMARY,
    "null_key_rows": NULL_KEY_ROWS,
    "staging_duplicate_rows": STAGING_DUPLICATE_ROWS,
    "file_stamp_times": FILE_STAMP_TIMES,
    "stale_staged_rows": STALE_STAGED_ROWS,
    "expire_changed_versions": EXPIRE_CHANGED_VERSIONS,
    "insert_new_tracks": INSERT_NEW_TRACKS,
    "open_next_versions": OPEN_NEXT_VERSIONS,
    "artist_current_tracks": ARTIST_CURRENT_TRACKS,
    "album_popularity_reversions": ALBUM_POPULARITY_REVERSIONS,
    "scd2_merge_staging": SCD2_MERGE_STAGING,
    "sequential_batch_merge": SEQUENTIAL_BATCH_MERGE,
    "apply_late_batches": APPLY_LATE_BATCHES,
    "bucket_rewrite_cost": BUCKET_REWRITE_COST,
    "dimension_invariant_violations": DIMENSION_INVARIANT_VIOLATIONS,
    "repair_duplicate_current_rows": REPAIR_DUPLICATE_CURRENT_ROWS,
    "unhashed_attribute_drift": UNHASHED_ATTRIBUTE_DRIFT,
    "same_time_conflicts": SAME_TIME_CONFLICTS,
    "release_date_forms": RELEASE_DATE_FORMS,
    "staged_length_violations": STAGED_LENGTH_VIOLATIONS,
    "late_loaded_files": LATE_LOADED_FILES,
    "album_lookup_failures": ALBUM_LOOKUP_FAILURES,
    "enrich_run_tracks": ENRICH_RUN_TRACKS,
    "run_report": RUN_REPORT,
    "popularity_history": POPULARITY_HISTORY,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS,
    "dimension_vs_backfill_diff": DIMENSION_VS_BACKFILL_DIFF,
    "out_of_order_landing": OUT_OF_ORDER_LANDING,
    "land_run_files": LAND_RUN_FILES,
}
