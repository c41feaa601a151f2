"""Reference SQL (DuckDB dialect) for the station ids in ``stations``."""


def _plain(name: str) -> str:
    return f"lower(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'))"


ASSIGN_STATIONS_SQL = f"""WITH found AS (
  SELECT 'document' AS source, location_name, lat, lon, count(*) AS rows FROM weather_payloads GROUP BY ALL
  UNION ALL
  SELECT 'forecast', NULL, lat, lon, count(*) FROM weather_forecasts GROUP BY ALL
),
looked_up AS (
  SELECT f.*,
    (SELECT min(site_id) FROM weather_sites s WHERE {_plain('s.location_name')} = {_plain('f.location_name')}) AS named,
    (SELECT min(site_id) FROM weather_sites s
     WHERE round(s.lat, 4) = round(f.lat, 4) AND round(s.lon, 4) = round(f.lon, 4)) AS placed
  FROM found f
)
SELECT source, location_name, lat, lon, coalesce(named, placed) AS site_id,
       CASE WHEN named IS NOT NULL THEN 'name' WHEN placed IS NOT NULL THEN 'place' END AS matched_by, rows
FROM looked_up"""
