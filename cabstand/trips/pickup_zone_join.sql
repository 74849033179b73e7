SELECT * FROM trips JOIN zones ON locationid = pulocationid
