len(list_filter(
    [UNPACK(concat(typeof(COLUMNS(*)), ':' || COLUMNS(*)::VARCHAR))],
    lambda cell: regexp_full_match(cell, '[A-Z]+|DOUBLE:-?nan')
))
