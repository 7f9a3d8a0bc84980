"""System sales: new orders, dated by their first deposit."""
