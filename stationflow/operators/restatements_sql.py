"""Reference SQL (DuckDB dialect) for ``restatements``: the whole daily history before and after a batch, compared."""

from stationflow.operators.payloads_sql import daily_history_select, hourly_history_cte
from stationflow.operators.upsert_sql import AFTER_BATCH_CTE

_FIGURES = ["temp_max", "temp_min", "temp_mean", "precip_total", "wind_speed_avg", "hours"]
_DIFFERS = " OR ".join(
    f"(o.{c} IS NULL) <> (n.{c} IS NULL) OR coalesce(abs(o.{c} - n.{c}) >= 0.000001, false)" for c in _FIGURES
)

RESTATED_DAYS_SQL = f"""WITH {AFTER_BATCH_CTE},
{hourly_history_cte()},
{hourly_history_cte('after_first', 'hourly_after')},
o AS ({daily_history_select()}),
n AS ({daily_history_select('hourly_after')})
SELECT location_name, date, lat, lon,
       CASE WHEN o.hours IS NULL THEN 'new' WHEN n.hours IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.temp_mean AS old_temp_mean, n.temp_mean AS new_temp_mean, o.precip_total AS old_precip_total,
       n.precip_total AS new_precip_total, o.hours AS old_hours, n.hours AS new_hours
FROM o FULL JOIN n USING (location_name, date, lat, lon)
WHERE {_DIFFERS}"""
