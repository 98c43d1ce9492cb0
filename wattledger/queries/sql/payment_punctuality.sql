SELECT kind AS instrument_type,
       if(payment_date IS NULL, 'sem_pagamento',
          if(payment_date <= due_date, 'pago_ate_o_vencimento', 'pago_apos_o_vencimento')) AS punctuality,
       count(*) AS instruments, CAST(@two_place_mean(payment_date - due_date) AS DECIMAL(12,2)) AS mean_days
FROM instrument_nodes GROUP BY ALL
