-- uses: ethnicities
SELECT unnest(['sde_dim_ss', 'sde_dim_demo']) AS dimension, * FROM ethnicities
