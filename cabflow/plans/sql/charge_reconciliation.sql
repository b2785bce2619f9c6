WITH charges AS (
  SELECT VendorID, total_amount, unnest([fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, Airport_fee, cbd_congestion_fee]) AS charge, row_number() OVER () AS trip
  FROM taxi_trips WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)
),
trips AS (
  SELECT trip, any_value(VendorID) AS vendor_id, count(*) FILTER (charge IS NULL OR isnan(charge)) AS missing,
    any_value(total_amount) - coalesce(sum(charge) FILTER (NOT isnan(charge)), 0) AS gap
  FROM charges GROUP BY trip
)
SELECT vendor_id, count(*) AS trips, count(*) FILTER (missing > 0) AS incomplete,
  count(*) FILTER (missing = 0 AND abs(gap) >= 0.005) AS mismatched,
  coalesce(sum(gap) FILTER (missing > 0), 0) AS implied_charges
FROM trips GROUP BY vendor_id
