-- The returns of every two different pairs in the windows where both have one.
WITH series AS $log_returns
SELECT own.pair, other.pair AS other_pair, window_start, own.log_return AS x, other.log_return AS y
FROM series own JOIN series other USING (window_start)
WHERE own.pair <> other.pair
