"""Portfolio jobs, which join each client with their company and latest payment."""
