SELECT s.*, CASE WHEN c.camera_id IS NULL THEN 'inserted'
                 WHEN (s.zone, s.latitude, s.longitude, s.installation_year)
                      IS NOT DISTINCT FROM (c.zone, c.latitude, c.longitude, c.installation_year) THEN 'unchanged'
                 ELSE 'updated' END AS change
FROM sheet_cameras s LEFT JOIN cameras c USING (camera_id)
UNION ALL
SELECT c.*, 'kept' FROM cameras c ANTI JOIN sheet_cameras s USING (camera_id)
