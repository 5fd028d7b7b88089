-- One row per distinct raw row, as the stream keeps it.
{dedupe_events}
