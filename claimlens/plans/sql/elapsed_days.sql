SELECT Id AS encounter_id, (epoch_ms(TS(STOP)) - epoch_ms(TS(START))) / 86400000.0 AS days FROM encounters
