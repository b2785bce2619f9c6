responses AS (
  SELECT DISTINCT response_id, city, start_date, end_date, fetched_at, http_status, body
  FROM weather_responses
),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM responses
),
checked AS (
  SELECT response_id, city, start_date, end_date, fetched_at, j,
    CASE
      WHEN http_status <> 200 THEN 'http_status'
      WHEN body IS NULL OR j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
      WHEN json_type(j, '$.hourly') IS DISTINCT FROM 'OBJECT'
        OR json_type(j, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.hourly.snowfall') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.hourly.showers') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.hourly.rain') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.hourly.visibility') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.hourly.precipitation') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.hourly.wind_speed_10m') IS DISTINCT FROM 'ARRAY' THEN 'missing_field'
      WHEN least(json_array_length(j, '$.hourly.time'), json_array_length(j, '$.hourly.temperature_2m'),
                 json_array_length(j, '$.hourly.snowfall'), json_array_length(j, '$.hourly.showers'),
                 json_array_length(j, '$.hourly.rain'), json_array_length(j, '$.hourly.visibility'),
                 json_array_length(j, '$.hourly.precipitation'), json_array_length(j, '$.hourly.wind_speed_10m'))
        <> greatest(json_array_length(j, '$.hourly.time'), json_array_length(j, '$.hourly.temperature_2m'),
                 json_array_length(j, '$.hourly.snowfall'), json_array_length(j, '$.hourly.showers'),
                 json_array_length(j, '$.hourly.rain'), json_array_length(j, '$.hourly.visibility'),
                 json_array_length(j, '$.hourly.precipitation'), json_array_length(j, '$.hourly.wind_speed_10m'))
        THEN 'length_mismatch'
    END AS reason,
    CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.hourly.time') = 'ARRAY'
         THEN json_array_length(j, '$.hourly.time')::INTEGER END AS n_hours
  FROM parsed
),
decoded AS (
  SELECT response_id, city, fetched_at, start_date, end_date,
    strptime(unnest(json_extract(j, '$.hourly.time')::VARCHAR[]), '%Y-%m-%dT%H:%M') AS weather_ts,
    unnest(json_extract(j, '$.hourly.temperature_2m')::DOUBLE[]) AS temperature_2m,
    unnest(json_extract(j, '$.hourly.snowfall')::DOUBLE[]) AS snowfall,
    unnest(json_extract(j, '$.hourly.showers')::DOUBLE[]) AS showers,
    unnest(json_extract(j, '$.hourly.rain')::DOUBLE[]) AS rain,
    unnest(json_extract(j, '$.hourly.visibility')::DOUBLE[]) AS visibility,
    unnest(json_extract(j, '$.hourly.precipitation')::DOUBLE[]) AS precipitation,
    unnest(json_extract(j, '$.hourly.wind_speed_10m')::DOUBLE[]) AS wind_speed_10m
  FROM checked WHERE reason IS NULL
),
hourly AS (
  SELECT city, weather_ts, temperature_2m AS temperature, snowfall, showers, rain, visibility,
         precipitation, wind_speed_10m, response_id
  FROM decoded
  QUALIFY row_number() OVER (PARTITION BY city, weather_ts
                             ORDER BY fetched_at DESC, response_id DESC) = 1
),
trip_weather AS (
  SELECT * FROM hourly WHERE city = 'Port Calder'
)
