-- The merged user dimension equals the one built from all rows.
{user_data}
