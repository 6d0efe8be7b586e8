SELECT request_id, api_name, attempts, first_class, last_class AS final_class,
       attempts - 1 AS retries, attempts > 4 AS over_budget,
       (epoch_us(last_sent) - epoch_us(first_sent)) / 1e6 AS span_s
FROM (@request_outcomes@) o
