SELECT download_id,
       CASE WHEN given_name IS NOT NULL THEN given_name
            WHEN contains(content_disposition, 'filename=')
                THEN trim(string_split(content_disposition, 'filename=')[-1], '"')
            ELSE string_split(url, '/')[-1] END AS file_name,
       CASE WHEN given_name IS NOT NULL THEN 'given'
            WHEN contains(content_disposition, 'filename=') THEN 'header'
            ELSE 'url' END AS name_source
FROM downloads
WHERE status < 400
