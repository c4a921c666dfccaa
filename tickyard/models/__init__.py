"""Statistical models fitted to the tick history."""
