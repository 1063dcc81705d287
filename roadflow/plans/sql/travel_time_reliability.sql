WITH moving AS (
    SELECT zone, hour(event_time)::INTEGER AS hour_of_day, avg_speed FROM timed_readings WHERE avg_speed > 0
), zones AS (
    SELECT zone, list(avg_speed ORDER BY avg_speed)[(85 * count(*) + 99) // 100] AS free_flow_speed FROM moving
    GROUP BY zone
), hours AS (
    SELECT zone, hour_of_day, count(*) AS readings, list(avg_speed ORDER BY avg_speed) AS speeds FROM moving
    GROUP BY ALL
)
SELECT h.zone, hour_of_day, readings, free_flow_speed,
       free_flow_speed / speeds[(50 * readings + 99) // 100] AS travel_time_index,
       free_flow_speed / speeds[(5 * readings + 99) // 100] AS planning_time_index
FROM hours h JOIN zones z ON z.zone IS NOT DISTINCT FROM h.zone
