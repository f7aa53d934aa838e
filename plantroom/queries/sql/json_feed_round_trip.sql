SELECT * FROM csv_feed_round_trip
