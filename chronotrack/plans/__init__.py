"""Named jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one parquet table per name (release_pages, album_details,
album_track_pages, landed_lines, track_staging, track_dim).
"""
