-- The incrementally refreshed tables hold the same rows as a full refresh.
{refresh_marts}
