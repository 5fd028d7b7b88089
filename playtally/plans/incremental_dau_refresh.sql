-- The refreshed daily dashboard equals the one built from all rows.
{dau_dashboard}
