-- Newest record of each parcel by recording time (records equal in parcel and time are copies).
SELECT * FROM parcels
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY recorded_at DESC) = 1
