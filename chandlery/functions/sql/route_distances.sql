SELECT route_id,
    CASE WHEN isfinite(lat_1 + lon_1 + lat_2 + lon_2) THEN 2 * asin(sqrt(greatest(0, least(1,
        sin((radians(lat_2) - radians(lat_1)) / 2) ** 2
        + cos(radians(lat_1)) * cos(radians(lat_2))
            * sin((radians(lon_2) - radians(lon_1)) / 2) ** 2
    )))) * 3961 END AS miles,
    miles * 1.60934::DOUBLE AS km
FROM feed_routes
