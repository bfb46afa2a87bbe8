-- uses: pcn_neighbours
SELECT unnest([code_a, code_b]) AS pcn_code, unnest([code_b, code_a]) AS neighbour
FROM pcn_neighbours
