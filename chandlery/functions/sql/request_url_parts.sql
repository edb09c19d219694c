SELECT payload_id, string_split_regex(for_host, '[/?]')[1] AS host,
    CASE
        WHEN contains(for_path, '/') THEN split_part(for_path[strpos(for_path, '/') + 1:], '?', 1)
        WHEN contains(for_path, '?') THEN ''
        ELSE for_path
    END AS path,
    nullif(string_split(string_split(url, 'symbol=')[2], '&')[1], '') AS symbol_param,
    nullif(string_split(string_split(url, 'limit=')[2], '&')[1], '') AS limit_param
FROM (
    SELECT *, url.replace('http://', '').replace('https://', '') AS for_path,
        url.replace('android-app://', '').replace('http://', '').replace('https://', '') AS for_host
    FROM payloads
)
