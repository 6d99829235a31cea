-- Missing build years and bedroom counts filled with each column's mode (smallest on a tie).
SELECT parcel_id, recorded_at,
       coalesce(CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END, (SELECT v FROM (SELECT CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS v, count(*) AS k FROM parcels WHERE CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS yearbuilt,
       coalesce(CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END, (SELECT v FROM (SELECT CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS v, count(*) AS k FROM parcels WHERE CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS bedroomcnt
FROM parcels
