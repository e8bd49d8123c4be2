-- Typed columns from each distinct app event's property list (first occurrence of a key wins).
WITH e AS (SELECT DISTINCT * FROM app_events)
SELECT event_time, customer_id, event_name, session_id, CAST(len(event_props) AS BIGINT) AS prop_count,
       list_filter(event_props, lambda x: x.key = 'screen')[1].value.string_value AS screen,
       list_filter(event_props, lambda x: x.key = 'ab_group')[1].value.string_value AS ab_group,
       list_filter(event_props, lambda x: x.key = 'campaign')[1].value.string_value AS campaign,
       list_filter(event_props, lambda x: x.key = 'amount')[1].value.int_value AS amount,
       list_filter(event_props, lambda x: x.key = 'tenor')[1].value.int_value AS tenor,
       list_filter(event_props, lambda x: x.key = 'latency_ms')[1].value.double_value AS latency_ms,
       list_filter(event_props, lambda x: x.key = 'is_first_time')[1].value.bool_value AS is_first_time
FROM e
