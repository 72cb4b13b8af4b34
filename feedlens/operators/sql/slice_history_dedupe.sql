-- One row per distinct row of the slice history.
SELECT DISTINCT event_date, dimension, dimension_value, views, likes, messages_received, messages_sent, users_received, users_sent
FROM slice_history
