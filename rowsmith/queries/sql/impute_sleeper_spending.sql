SELECT passenger_id, cryo_sleep, ${sleeper_amounts},
       if(cryo_sleep, 5 - list_count([${amounts}]), 0)::INTEGER AS filled_cells
FROM (${train})
