"""Recent-activity dashboard for each region."""
