SELECT DISTINCT building_id, replace(building_id, 'BLDG_', 'Building ') AS building_name, site_id
FROM registry
WHERE building_id IS NOT NULL AND site_id IS NOT NULL
