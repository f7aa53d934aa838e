SELECT * EXCLUDE (texts, numbers)
         REPLACE (numbers[1] AS temperature, numbers[2] AS humidity, numbers[3] AS pressure,
                  numbers[4] AS vibration, numbers[5] AS power_consumption)
FROM message_fields
