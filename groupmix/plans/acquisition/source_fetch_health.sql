-- uses: all_tries
SELECT host,
       date_trunc('week', make_timestamp(epoch_us(fetched_at)))::DATE AS week_start,
       count(*) AS n_tries,
       count(*) FILTER (status < 400) AS n_ok,
       count(*) FILTER (status = 403) AS n_refused,
       count(*) FILTER (status >= 400 AND status != 403) AS n_error,
       count(*) - count(status) AS n_no_response,
       count(DISTINCT url) - count(DISTINCT url) FILTER (status < 400) AS n_urls_down
FROM all_tries
GROUP BY ALL
