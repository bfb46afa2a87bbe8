SELECT *,
       if(contains(url, '://'), lower(regexp_extract(url, '://([^/?#]*)', 1)), NULL) AS host
FROM (SELECT url, fetched_at, status FROM crawl_pages
      UNION ALL
      SELECT url, fetched_at, status FROM downloads)
