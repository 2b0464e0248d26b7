-- App trip totals with NULL parts as zero.
SELECT source_file, source_row_number,
       coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(sales_tax, 0)
         + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0) AS total_amount
FROM fhvhv_trips
