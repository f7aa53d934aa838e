SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, topic, payload,
       make_timestamp(epoch_us(received_at))::DATE AS received_date
FROM broker_messages
