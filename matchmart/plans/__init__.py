"""Plans that compose the operators into the warehouse's models, reports and jobs."""
