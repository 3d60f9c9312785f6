"""DataFrame-to-DataFrame building blocks composed by the jobs in
`revcell.plans`."""
