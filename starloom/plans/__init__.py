"""Query plans: cleansing steps, the star schema, reports and the refresh jobs."""
