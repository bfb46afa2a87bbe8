SELECT *,
       if(regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001',
          try_strptime(start_date, '%Y%m%d')::DATE, NULL) AS first_day,
       if(regexp_full_match(end_date, '[0-9]{8}') AND end_date >= '0001',
          try_strptime(end_date, '%Y%m%d')::DATE, NULL) AS last_day
FROM memberships
