-- uses: parsed_positions, geometry_faults
-- The formulas as Ordnance Survey's guide prints them, with the latitude found by iteration.
WITH constants AS (
    SELECT 6378137e0 AS wgs_a, 1 - (1 - 1 / 298.257223563e0) ** 2 AS wgs_e2,
           1 + 20.4894e-6 AS s,
           radians(-0.1502 / 3600) AS rx, radians(-0.2470 / 3600) AS ry,
           radians(-0.8421 / 3600) AS rz,
           6377563.396e0 AS a, 6356256.909e0 AS b, 1 - b * b / (a * a) AS e2,
           (a - b) / (a + b) AS n, 0.9996012717e0 AS f0, radians(49) AS phi0
),
cartesian AS (
    SELECT *, wgs_a / sqrt(1 - wgs_e2 * sin(radians(lat)) ** 2) AS wgs_nu,
           wgs_nu * cos(radians(lat)) * cos(radians(lon)) AS wx,
           wgs_nu * cos(radians(lat)) * sin(radians(lon)) AS wy,
           wgs_nu * (1 - wgs_e2) * sin(radians(lat)) AS wz
    FROM (FROM parsed_positions ANTI JOIN geometry_faults USING (feature_id)), constants
),
shifted AS (
    SELECT *, -446.448 + s * (wx - rz * wy + ry * wz) AS x,
           125.157 + s * (rz * wx + wy - rx * wz) AS y,
           -542.060 + s * (-ry * wx + rx * wy + wz) AS z
    FROM cartesian
),
polar AS (SELECT *, sqrt(x * x + y * y) AS p, atan2(y, x) - radians(-2) AS dl FROM shifted),
geodetic AS (
    SELECT *, list_reduce(
        [atan2(z, p * (1 - e2)), 0, 0, 0, 0],
        lambda guess, _: atan2(z + e2 * a / sqrt(1 - e2 * sin(guess) ** 2) * sin(guess), p)) AS phi
    FROM polar
),
terms AS (
    SELECT *, cos(phi) AS c, tan(phi) AS t,
           a * f0 / sqrt(1 - e2 * sin(phi) ** 2) AS nu,
           a * f0 * (1 - e2) / (1 - e2 * sin(phi) ** 2) ** 1.5 AS rho,
           nu / rho - 1 AS eta2,
           b * f0 * ((1 + n + 5 / 4 * n ** 2 + 5 / 4 * n ** 3) * (phi - phi0)
               - (3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * sin(phi - phi0) * cos(phi + phi0)
               + 15 / 8 * (n ** 2 + n ** 3) * sin(2 * (phi - phi0)) * cos(2 * (phi + phi0))
               - 35 / 24 * n ** 3 * sin(3 * (phi - phi0)) * cos(3 * (phi + phi0))) AS m
    FROM geodetic
)
SELECT feature_id, code, type, polygon_no, ring_no, position_no, lon, lat,
       400000 + nu * c * dl + nu / 6 * c ** 3 * (nu / rho - t ** 2) * dl ** 3
           + nu / 120 * c ** 5 * (5 - 18 * t ** 2 + t ** 4 + 14 * eta2 - 58 * t ** 2 * eta2)
               * dl ** 5 AS easting,
       -100000 + m + nu / 2 * sin(phi) * c * dl ** 2
           + nu / 24 * sin(phi) * c ** 3 * (5 - t ** 2 + 9 * eta2) * dl ** 4
           + nu / 720 * sin(phi) * c ** 5 * (61 - 58 * t ** 2 + t ** 4) * dl ** 6 AS northing
FROM terms
