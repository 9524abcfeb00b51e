(cryo_sleep = 1 AND len([a FOR a IN [${amounts}] IF a = 0]) < 5)
