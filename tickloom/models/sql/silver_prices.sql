WITH staged AS $stage_ticks
SELECT * FROM $silver_of_staged
