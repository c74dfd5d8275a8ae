"""The star schema: staging views, dimensions, facts and the jobs that publish them."""
