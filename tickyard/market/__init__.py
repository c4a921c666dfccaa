"""Market analytics on the tick table: bars, quotes, curves, volume and returns."""
