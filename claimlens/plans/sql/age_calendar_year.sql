SELECT patient_id, age_calendar AS age FROM {{patient_age_at_latest_encounter}} a
