-- uses: network_shares, grid_positions
SELECT feature_id, pcn_code, name, n_emis, n_tpp, emis_proportion, color_index,
       nullif(count(easting), 0)::INTEGER AS n_positions,
       min(easting) AS min_easting, min(northing) AS min_northing,
       max(easting) AS max_easting, max(northing) AS max_northing
FROM pcn_features f
JOIN network_shares ON pcn_code = f.code
LEFT JOIN grid_positions USING (feature_id)
GROUP BY ALL
