WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY download_id)
            - row_number() OVER (PARTITION BY url, body ORDER BY download_id) AS island
    FROM downloads
    WHERE status < 400 AND body IS NOT NULL
)
SELECT url,
       (row_number() OVER (PARTITION BY url ORDER BY min(download_id)))::INTEGER AS version_no,
       min(download_id) AS first_download_id,
       sha256(body) AS sha256, octet_length(body) AS n_bytes,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_downloads
FROM islands
GROUP BY url, body, island
